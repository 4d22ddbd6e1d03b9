"""Align the output of two tokenizers, A and B, on the same texts, as needed for cross-tokenizer distillation.

Each tokenization is a sparse token-by-byte incidence matrix. Multiplying A's matrix by the transpose of B's gives one
entry, a *link*, for each pair of overlapping tokens. A *group* ends wherever both tokenizations have a token boundary
at the same byte. Multiplying the token-by-group incidence matrices links all tokens in the same group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    map_batches,
    counts_to_offsets,
    apply_text_udf,
    to_struct_array,
    run_starts,
    slice_texts_by_bytes,
)
from stackwatch.llm.buckets import coalesce_arrays
from stackwatch.llm.byte_tokens import TokenBatch, tokenizer_pair
from stackwatch.llm.lookups import is_broadcastable, join_salted
from stackwatch.llm.plumbing import workspace
from stackwatch.llm.sparse import Csr
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import materialize

_LINKS_TYPE = "array<struct<a: int, b: int, weight: int>>"
_ALIGNMENT_TYPE = f"struct<a_ids: array<int>, b_ids: array<int>, groups: array<struct<n_a: int, n_b: int>>, links: {_LINKS_TYPE}>"
_TOTAL_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SUMMARY_TYPE = f"struct<{': long, '.join(_TOTAL_COLUMNS)}: long, groups_sha256: string, pairs: array<long>, uses: array<int>>"
# Align text in chunks small enough for the per-byte arrays to fit in the CPU cache.
_ALIGNED_BYTES, _LOT_PAIRS = 2**16, 2 * 10**6
_ID_BITS = 21


@dataclass(frozen=True)
class Alignment:
    """Tokenizations A and B of the same texts, with their overlaps and token counts per group."""

    a: TokenBatch
    b: TokenBatch
    overlaps: Csr
    a_per_group: np.ndarray
    b_per_group: np.ndarray

    @classmethod
    def of(cls, a: TokenBatch, b: TokenBatch) -> "Alignment":
        overlaps = Csr.of_runs(a.lengths) @ Csr.of_runs(b.lengths).transposed()
        rows, columns = overlaps.rows(), overlaps.columns
        # Both token indices advance between consecutive links only at a shared boundary, which starts a new group.
        group_starts = np.flatnonzero(
            (np.diff(rows, prepend=-1) > 0) & (np.diff(columns, prepend=-1) > 0)
        )
        group_sizes = np.diff(rows[group_starts], append=len(a.ids)), np.diff(
            columns[group_starts], append=len(b.ids)
        )
        return cls(a, b, overlaps, *group_sizes)

    def shared_groups(self) -> Csr:
        """Return a matrix with an entry for each pair of A and B tokens in the same group."""
        return Csr.of_runs(self.a_per_group).transposed() @ Csr.of_runs(
            self.b_per_group
        )

    def group_bounds(self) -> np.ndarray:
        """Return the offsets that delimit each text's groups."""
        return np.searchsorted(counts_to_offsets(self.a_per_group), self.a.bounds)


def align_tokens(
    documents: DataFrame, a_file: str, b_file: str, whole_groups: bool = False
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``a_ids``, ``b_ids``, ``groups`` (token counts) and ``links``.

    Each file is a byte-level ``tokenizers`` vocabulary or a SentencePiece model. Both encode the full text with a
    leading space and no special tokens. A link holds the indices ``a`` and ``b`` of two overlapping tokens, and the
    number of bytes they share as ``weight``. With ``whole_groups``, all tokens in a group are linked with weight 1.
    The lists are empty if the text is null or empty, or if either tokenization does not reproduce it exactly.
    """
    tokenizer_files = _broadcast_tokenizer_files(documents.sparkSession, a_file, b_file)

    def align(texts: pa.Array) -> pa.Array:
        alignment = Alignment.of(*tokenizer_pair(*tokenizer_files.value).encode(texts))
        links = alignment.shared_groups() if whole_groups else alignment.overlaps
        link_bounds = links.offsets[alignment.a.bounds]
        a_starts, b_starts = (
            np.repeat(tokens.bounds[:-1], np.diff(link_bounds))
            for tokens in (alignment.a, alignment.b)
        )
        link_structs = to_struct_array(
            a=links.rows() - a_starts, b=links.columns - b_starts, weight=links.values
        )
        return to_struct_array(
            a_ids=_to_list_array(alignment.a.bounds, alignment.a.ids),
            b_ids=_to_list_array(alignment.b.bounds, alignment.b.ids),
            groups=_to_list_array(
                alignment.group_bounds(),
                to_struct_array(n_a=alignment.a_per_group, n_b=alignment.b_per_group),
            ),
            links=_to_list_array(link_bounds, link_structs),
        )

    alignment_col = apply_text_udf(
        documents.sparkSession, align, F.col("text"), _ALIGNMENT_TYPE
    )
    return documents.select("doc_id", F.inline(F.array(alignment_col)))


@dataclass(frozen=True)
class AlignmentStatistics:
    """Corpus-level alignment statistics for two vocabularies.

    ``pairs`` maps one vocabulary to the other. It has one row per linked ``a_id`` and ``b_id``, with their document
    frequency as ``n_documents``. ``is_best`` is true if no other pair with that ``a_id`` has a higher count.

    ``documents`` has one row per input row: ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (the
    number of links that are best pairs), ``count_sum`` (the sum of ``n_documents`` over all links) and
    ``groups_sha256`` (a digest of the grouped token ids, serialized as ``a1,a2|b1;a3|b2,b3``).
    """

    pairs: DataFrame
    documents: DataFrame

    @classmethod
    def of(
        cls, documents: DataFrame, a_file: str, b_file: str
    ) -> "AlignmentStatistics":
        """Align all texts as in ``align_tokens`` and count their overlap links, encoding each text only once.

        A text with no tokens gets zero counts and an empty digest. Duplicate rows count as separate documents.
        """
        spark = documents.sparkSession
        tokenizer_files = _broadcast_tokenizer_files(spark, a_file, b_file)

        def summarize(texts: pa.Array) -> pa.Array:
            tokenizers = tokenizer_pair(*tokenizer_files.value)
            if max(tokenizers.sizes) > 2**_ID_BITS:
                raise ValueError(f"a vocabulary may have at most {2**_ID_BITS} ids")
            token_batches = tokenizers.encode(texts)
            n_ids = max(tokenizers.sizes)
            offsets = counts_to_offsets(
                np.array(
                    [
                        len(chunk)
                        for chunk in slice_texts_by_bytes(texts, _ALIGNED_BYTES)
                    ]
                )
            )
            alignments = (
                Alignment.of(
                    *[_slice_tokens(tokens, *span) for tokens in token_batches]
                )
                for span in pairwise(offsets)
            )
            return pa.concat_arrays(
                [_summarize_alignments(alignment, n_ids) for alignment in alignments]
            )

        with workspace(spark) as folder:
            summary_col = apply_text_udf(spark, summarize, F.col("text"), _SUMMARY_TYPE)
            summaries = materialize(
                documents.select("doc_id", F.inline(F.array(summary_col)))
            )
            pairs = materialize(_count_pairs(summaries), folder=f"{folder}/pairs")
            scored = (
                _score_by_broadcast(summaries, pairs)
                if is_broadcastable(pairs)
                else _score_by_join(summaries, pairs)
            )
            scored = materialize(
                scored.select(
                    "doc_id", *_TOTAL_COLUMNS, "n_best", "count_sum", "groups_sha256"
                ),
                folder=folder,
            )
        return cls(pairs.drop("pair"), scored)


def _broadcast_tokenizer_files(spark: SparkSession, *files: str) -> Broadcast:
    return spark.sparkContext.broadcast(
        [Location(spark, file).read() for file in files]
    )


def _to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(values))


def _slice_tokens(tokens: TokenBatch, start: int, end: int) -> TokenBatch:
    span = slice(tokens.bounds[start], tokens.bounds[end])
    return TokenBatch(
        tokens.ids[span],
        tokens.lengths[span],
        tokens.bounds[start : end + 1] - span.start,
    )


def _summarize_alignments(alignment: Alignment, n_ids: int) -> pa.Array:
    """Return each text's totals, digest, distinct linked id ``pairs`` and their occurrence counts (``uses``)."""
    a = alignment.a
    b = alignment.b
    links = alignment.overlaps
    n_links = np.diff(links.offsets[a.bounds])
    text_prefixes = np.arange(len(a.bounds)) << 2 * _ID_BITS
    pairs = np.repeat(
        a.ids.astype(np.int64) << _ID_BITS, np.diff(links.offsets)
    ) | b.ids.take(links.columns)
    keys = np.sort(np.repeat(text_prefixes[:-1], n_links) | pairs)
    key_starts = run_starts(keys)
    bounds = np.searchsorted(keys[key_starts], text_prefixes)
    return to_struct_array(
        n_a=np.diff(a.bounds),
        n_b=np.diff(b.bounds),
        n_groups=np.diff(alignment.group_bounds()),
        n_links=n_links,
        groups_sha256=pa.array(_compute_digests(alignment, n_ids), pa.string()),
        pairs=_to_list_array(bounds, keys[key_starts] & 2 ** (2 * _ID_BITS) - 1),
        uses=_to_list_array(
            bounds, np.diff(key_starts, append=len(keys)).astype(np.int32)
        ),
    )


@lru_cache(maxsize=1)
def _format_ids(n_ids: int) -> pa.Array:
    """Return a lookup table of three strings per id: its decimal form followed by ``,``, ``|`` or ``;``."""
    return pa.array(
        [f"{token_id}{separator}" for token_id in range(n_ids) for separator in ",|;"],
        pa.large_string(),
    )


def _compute_digests(alignment: Alignment, n_ids: int) -> list[str]:
    a_offsets = counts_to_offsets(alignment.a_per_group)
    b_offsets = counts_to_offsets(alignment.b_per_group)
    codes = np.empty(a_offsets[-1] + b_offsets[-1], np.int32)
    codes[
        np.arange(a_offsets[-1]) + np.repeat(b_offsets[:-1], alignment.a_per_group)
    ] = (3 * alignment.a.ids)
    codes[
        np.arange(b_offsets[-1]) + np.repeat(a_offsets[1:], alignment.b_per_group)
    ] = (3 * alignment.b.ids)
    codes[a_offsets[1:] + b_offsets[:-1] - 1] += 1
    codes[a_offsets[1:] + b_offsets[1:] - 1] += 2
    _, offsets, content = _format_ids(n_ids).take(codes).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        alignment.a.bounds + alignment.b.bounds
    ].tolist()
    return [
        sha256(content[start : end - 1]).hexdigest() if end > start else ""
        for start, end in pairwise(bounds)
    ]


def _count_pairs(summaries: DataFrame) -> DataFrame:
    """Count documents per pair, pre-aggregating in each task so a frequent pair shuffles about one row per task."""

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for chunk in coalesce_arrays(
            (batch["pairs"].flatten().to_numpy() for batch in batches), _LOT_PAIRS
        ):
            yield dict(
                zip(("pair", "n_documents"), np.unique(chunk, return_counts=True))
            )

    pair_counts = map_batches(
        summaries.select("pairs"), pre_aggregate, "pair long, n_documents long"
    )
    pair_counts = pair_counts.groupBy("pair").agg(
        F.sum("n_documents").alias("n_documents")
    )
    a_id = F.shiftright("pair", _ID_BITS).cast("int")
    b_id = (F.col("pair") % 2**_ID_BITS).cast("int")
    # Each window partition is bounded by the size of the other vocabulary.
    is_best = F.col("n_documents") == F.max("n_documents").over(
        Window.partitionBy(a_id)
    )
    return pair_counts.select(
        "pair",
        a_id.alias("a_id"),
        b_id.alias("b_id"),
        "n_documents",
        is_best.alias("is_best"),
    )


def _score_by_broadcast(summaries: DataFrame, pairs: DataFrame) -> DataFrame:
    table = (
        pairs.select("pair", "n_documents", F.col("is_best").cast("long"))
        .toArrow()
        .sort_by("pair")
    )
    broadcast_pairs = summaries.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )
    base_schema = summaries.drop("pairs", "uses").schema

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pair_keys, n_documents, is_best = broadcast_pairs.value
        for batch in batches:
            indices, counts = (
                np.searchsorted(pair_keys, batch["pairs"].flatten()),
                batch["uses"].flatten().to_numpy(),
            )
            bounds = counts_to_offsets(pc.list_value_length(batch["pairs"]).to_numpy())
            n_best, count_sum = (
                np.diff(counts_to_offsets(counts * values.take(indices))[bounds])
                for values in (is_best, n_documents)
            )
            yield {
                **{name: batch[name] for name in base_schema.names},
                "n_best": n_best,
                "count_sum": count_sum,
            }

    return map_batches(
        summaries, score_batches, f"{base_schema.toDDL()}, n_best long, count_sum long"
    )


def _score_by_join(summaries: DataFrame, pairs: DataFrame) -> DataFrame:
    """Score documents with salted joins when ``pairs`` is too large to broadcast.

    Texts with the same digest have the same links, so they are deduplicated before scoring.
    """
    distinct_texts = (
        summaries.filter("n_links > 0")
        .select("groups_sha256", "pairs", "uses")
        .dropDuplicates(["groups_sha256"])
    )
    text_pairs = distinct_texts.select(
        "groups_sha256", F.inline(F.arrays_zip("pairs", "uses")).alias("pair", "times")
    )
    joined = join_salted(
        text_pairs,
        pairs.withColumnRenamed("n_documents", "uses"),
        ["pair"],
        ["groups_sha256"],
    )
    scores = joined.groupBy("groups_sha256").agg(
        F.sum(F.col("times") * F.col("is_best").cast("long")).alias("n_best"),
        F.sum(F.col("times") * F.col("uses")).alias("count_sum"),
    )
    digest_counts = summaries.groupBy("groups_sha256").agg(F.count("*").alias("uses"))
    scores = materialize(digest_counts.join(scores, "groups_sha256", "left").fillna(0))
    return join_salted(
        summaries.drop("pairs", "uses"), scores, ["groups_sha256"], ["doc_id"]
    )
