"""Exact Jaccard similarity self-join and near-duplicate removal over word shingles.

Similar pairs are found by the recursive pivot partitioning in ``pivot_regions``. Unrelated documents are all at
distance 1 from each other, so pivots cannot separate them. Three lossless steps therefore build the initial regions:

1. Documents with identical shingle sets are collapsed into one node.
2. Sets with too many unique shingles to match any other set are pruned. Counting a sample of the shingle
   hashes is enough to prove this for most of them.
3. Prefix filtering: similar sets share one of their rarest shingles, so sets that are not connected through
   such shingles start in separate regions.

Words are split on ASCII whitespace, with A to Z lower-cased, and texts are never truncated. A text shorter than
the shingle size has one shingle. A null or empty text has none and matches nothing. Shingles are compared by
their 64-bit hashes.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    WHITESPACE_SPLIT_TABLE,
    Words,
    group_into_lists,
    join_texts,
    counts_to_offsets,
    apply_text_udf,
    hash_ranges,
    to_struct_array,
)
from stackwatch.llm.components import connected_components
from stackwatch.llm.lookups import (
    join_to_documents,
    with_join_hint,
    join_salted,
    join_skewed,
)
from stackwatch.llm.pivot_regions import RegionJoin
from stackwatch.llm.plumbing import (
    document_key,
    numbered,
    unique_column_name,
    workspace,
)
from stackwatch.sources.scratch import materialize

# Extra fraction of the hash space to sample, beyond the fraction of shingles by which similar sets may differ.
_SLICE_MARGIN = 0.08


@dataclass(frozen=True)
class JaccardSettings:
    """Documents match when the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need at least one word, and percent must be from 1 to 100"
            )


def find_near_duplicate_groups(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, including its own, and is null only
    if all of those ids are null. Repeated rows are treated like any other duplicates.
    """
    with workspace(documents.sparkSession) as folder:
        groups_df = _Corpus.of(documents, settings).groups()
        columns = [
            "key.doc_id",
            "n_shingles",
            F.col("first.doc_id").alias("component_id"),
            "component_size",
        ]
        return materialize(groups_df.select(*columns), folder=folder)


def find_similar_pairs(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Return every similar pair as ``doc_id``, ``earlier_id`` and ``similarity``.

    Documents with identical shingle sets are represented by the first of them, and the rest are paired only with it.
    """
    with workspace(documents.sparkSession) as folder:
        return materialize(_Corpus.of(documents, settings).pairs(), folder=folder)


def drop_near_duplicates(
    documents: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """Keep one unchanged copy of the first row in each near-duplicate group. Rows without words are all kept."""
    with workspace(documents.sparkSession) as folder:
        groups_df = (
            _Corpus.of(documents, settings).groups().filter("component_size > 1")
        )
        key_counts = groups_df.groupBy(
            "key", (F.col("key") == F.col("first")).alias("stays")
        ).count()
        duplicate_keys = materialize(
            key_counts.filter("NOT stays OR count > 1"), folder=folder
        )
    lookup_col = unique_column_name(documents, "surplus")
    unique_df = join_to_documents(documents, duplicate_keys, lookup_col, "left_anti")
    if duplicate_keys.filter("stays").isEmpty():
        return unique_df
    repeated_by_key = join_to_documents(
        documents, duplicate_keys.filter("stays"), lookup_col, "left_semi"
    ).groupBy(document_key())
    representatives_df = repeated_by_key.agg(
        F.min_by(F.struct("*"), F.to_json(F.struct("*"))).alias("row")
    )
    return unique_df.union(representatives_df.select("row.*"))


def _compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes in one flat array, along with the text index of each hash."""
    words = Words.of(join_texts(texts), WHITESPACE_SPLIT_TABLE)
    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    offsets = counts_to_offsets(counts)
    starts = np.arange(len(text_indices)) + (words.bounds - offsets)[text_indices]
    hashes = hash_ranges(
        words.hashes(),
        starts,
        np.minimum(starts + shingle_size, words.bounds[text_indices + 1]),
    )
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_distinct = np.r_[
        True, (hashes[1:] != hashes[:-1]) | (text_indices[1:] != text_indices[:-1])
    ][: len(hashes)]
    return hashes[is_distinct], text_indices[is_distinct]


@dataclass(frozen=True)
class _Corpus:
    """A shingled corpus.

    ``sketches`` has one row per input row. ``sets`` has one row per distinct shingle set, with its ``node`` id
    and smallest document ``key``.
    """

    documents: DataFrame
    resemblance: JaccardSettings
    sketches: DataFrame
    sets: DataFrame

    @classmethod
    def of(cls, documents: DataFrame, settings: JaccardSettings) -> "_Corpus":
        sample_cutoff = round(1024 * (1 - settings.percent / 100 + _SLICE_MARGIN))

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hashes, text_indices = _compute_shingle_sets(texts, settings.shingle_words)
            sizes = np.bincount(text_indices, minlength=len(texts))
            is_sampled = hashes & 1023 < sample_cutoff
            shingle_sets = np.split(hashes, np.cumsum(sizes)[:-1])
            digests = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in shingle_sets
            ]
            sampled_hashes = group_into_lists(
                hashes[is_sampled], text_indices[is_sampled], len(texts)
            )
            return to_struct_array(
                n_shingles=sizes,
                digest=pa.array(digests, pa.binary()),
                counted=sampled_hashes,
            )

        schema = "struct<n_shingles: long, digest: binary, counted: array<long>>"
        sketch = apply_text_udf(
            documents.sparkSession, compute_sketches, F.col("text"), schema
        )
        sketches = materialize(
            documents.select(document_key().alias("key"), F.inline(F.array(sketch)))
        )
        sets = sketches.filter("n_shingles > 0").groupBy("digest", "n_shingles")
        sets = sets.agg(F.min("key").alias("key"), F.count("*").alias("copies"))
        return cls(
            documents, settings, sketches, materialize(numbered(sets, "node", "digest"))
        )

    def groups(self) -> DataFrame:
        """Return each row's ``key`` and ``n_shingles``, with the ``first`` key and row count of its component."""
        edges = RegionJoin(self.resemblance.percent, spanning=True).links(
            self._first_regions()
        )
        roots = connected_components(materialize(edges.select("node", "other")))
        duplicate_sets = self.sets.join(roots, "node", "left").filter(
            "root IS NOT NULL OR copies > 1"
        )
        duplicate_sets = materialize(
            duplicate_sets.withColumn("root", F.coalesce("root", "node"))
        )
        aggregations = [
            F.min("key").alias("first"),
            F.sum("copies").alias("component_size"),
            F.count("*").alias("uses"),
        ]
        labeled_sets = join_skewed(
            duplicate_sets,
            materialize(duplicate_sets.groupBy("root").agg(*aggregations)),
            ["root"],
            ["node"],
        )
        labeled_sets = materialize(
            labeled_sets.select(
                "digest", "first", "component_size", F.col("copies").alias("uses")
            )
        )
        rows = self.sketches.select("key", "n_shingles", "digest")
        non_empty_rows = join_skewed(
            rows.filter("n_shingles > 0"), labeled_sets, ["digest"], ["key"], "left"
        )
        singleton_defaults = {
            "first": F.coalesce("first", "key"),
            "component_size": F.coalesce("component_size", F.lit(1)),
        }
        return non_empty_rows.unionByName(
            rows.filter("n_shingles = 0"), allowMissingColumns=True
        ).withColumns(singleton_defaults)

    def pairs(self) -> DataFrame:
        edges = RegionJoin(self.resemblance.percent, spanning=False).links(
            self._first_regions()
        )
        representatives = self.sets.select(
            "node", "digest", F.col("key").alias("first"), F.col("copies").alias("uses")
        )
        similar_pairs = edges.join(representatives, "node").join(
            self.sets.select(F.col("node").alias("other"), "key"), "other"
        )
        exact_pairs = join_skewed(
            self.sketches.select("key", "digest"),
            representatives.filter("uses > 1"),
            ["digest"],
            ["key"],
        )
        all_pairs = similar_pairs.select("key", "first", "similarity").union(
            exact_pairs.select("key", "first", F.lit(1.0))
        )
        ordered_pairs = all_pairs.filter("key != first").select(
            F.greatest("key", "first"), F.least("key", "first"), "similarity"
        )
        distinct_pairs = ordered_pairs.toDF("later", "earlier", "similarity").distinct()
        return distinct_pairs.select(
            "later.doc_id", F.col("earlier.doc_id").alias("earlier_id"), "similarity"
        )

    def _sociable_sets(self) -> DataFrame:
        """Return ``node`` and ``shingles`` for the candidate sets, pruning those the hash sample proves cannot match."""
        spark = self.documents.sparkSession
        shingle_size = self.resemblance.shingle_words
        set_hash = F.xxhash64("digest")
        sampled_shingles = self.sketches.select(
            set_hash.alias("tag"), "counted"
        ).select("tag", F.explode("counted").alias("shingle"))
        tag_ranges = sampled_shingles.groupBy("shingle").agg(
            F.min("tag").alias("tag"), F.max("tag").alias("last_tag")
        )
        unique_counts = (
            tag_ranges.filter("tag = last_tag")
            .groupBy("tag")
            .agg(F.count("*").alias("own"))
        )
        sets = (
            self.sets.withColumn("tag", set_hash)
            .join(unique_counts.hint("merge"), "tag", "left")
            .fillna({"own": 0})
        )
        is_candidate = 100 * (
            F.col("n_shingles") - F.col("own")
        ) >= self.resemblance.percent * F.col("n_shingles")
        candidates = materialize(sets.filter(is_candidate).select("key", "node"))

        def compute_shingles(texts: pa.Array) -> pa.Array:
            return group_into_lists(
                *_compute_shingle_sets(texts, shingle_size), len(texts)
            )

        texts = join_to_documents(
            self.documents.select("doc_id", "text"), candidates, "set", "inner"
        ).select("set.node", "text")
        shingle_hashes = apply_text_udf(
            spark, compute_shingles, F.col("text"), "array<long>"
        )
        return materialize(
            texts.distinct().select("node", shingle_hashes.alias("shingles"))
        )

    def _first_regions(self) -> DataFrame:
        """Assign candidate sets to initial regions, one ``region`` per component connected by their rarest shingles."""
        sets = self._sociable_sets()
        percent = self.resemblance.percent
        sets_with_size = sets.withColumn("size", F.size("shingles").cast("long"))
        postings = sets_with_size.select(
            "node", "size", F.explode("shingles").alias("shingle")
        )
        shared_shingles = materialize(
            postings.groupBy("shingle")
            .agg(F.count("*").alias("uses"))
            .filter("uses > 1")
        )
        rarity_window = Window.partitionBy("node").orderBy("uses", "shingle")
        full_window = rarity_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        n_unique = F.col("size") - F.count("*").over(full_window)
        ranked = join_salted(postings, shared_shingles, ["shingle"], ["node"])
        ranked = ranked.withColumns(
            {"oddness": n_unique, "rank": n_unique + F.row_number().over(rarity_window)}
        )

        def is_in_prefix(numerator: int, denominator: int) -> Column:
            """Check whether this shingle and the more frequent ones make up at least the given fraction of the set."""
            return (F.col("size") - F.col("rank") + 1) * denominator >= F.col(
                "size"
            ) * numerator

        # The overlap is a larger fraction of the smaller set in a pair, so a shorter prefix is enough for that set.
        in_short_prefix = is_in_prefix(2 * percent, 100 + percent).alias("leads")
        prefixes = materialize(
            ranked.filter(is_in_prefix(percent, 100)).select(
                "node", "oddness", "shingle", in_short_prefix
            )
        )
        hub = F.min(F.when(F.col("leads"), F.col("node"))).alias("hub")
        hubs = (
            prefixes.groupBy("shingle")
            .agg(hub, F.count("*").alias("uses"))
            .filter("uses > 1 AND hub IS NOT NULL")
        )
        edges = join_skewed(prefixes, materialize(hubs), ["shingle"], ["node"]).select(
            "node", "hub"
        )
        regions = connected_components(edges).toDF("node", "region")
        regions = materialize(
            regions.join(prefixes.select("node", "oddness").distinct(), "node")
        )
        return materialize(sets.join(with_join_hint(regions), "node"))
