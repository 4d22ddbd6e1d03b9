"""Exact BM25 search over a corpus using bit-sliced Bloom signatures.

The index is a table of ``signature_blocks``, built in one pass without a shuffle. Queries are broadcast in batches
of bounded size. Blocks are searched in waves, each sixteen times larger than the last, and a wave returns only hits
that beat the top-k threshold from earlier waves. This keeps the hits per query low regardless of the number of tasks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    ALPHANUMERIC_TABLE,
    Words,
    join_texts,
    map_batches,
    apply_text_udf,
    slice_batch_by_bytes,
)
from stackwatch.llm.plumbing import sanitize_text, workspace
from stackwatch.llm.signature_blocks import (
    BLOCK_SCHEMA,
    HIT_DTYPE,
    BlockSearch,
    Queries,
    BM25Ranking,
    build_block,
    lookup_term_ids,
)
from stackwatch.sources.scratch import materialize, scratch_folder
from stackwatch.sources.tables import create_small_dataframe

_BLOCK_BYTES, _BLOCK_DOCUMENTS = 2**21, 2048
_LOT_QUERIES, _LOT_TERMS = 1000, 100_000
_WAVE_GROWTH, _FIRST_WAVE_BLOCKS = 16, 8
# Keep row groups small: block rows are large, and a reader loads a whole row group into memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}
_HITS_SCHEMA = "query long, score long, is_unnamed boolean, doc_id long"


@dataclass(frozen=True)
class SignatureIndex:
    """A BM25 index of signature ``blocks``.

    ``n_documents`` counts documents with at least one term, and ``n_terms`` counts all term occurrences.
    Terms are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    """

    blocks: DataFrame
    n_blocks: int
    n_documents: int
    n_terms: int

    @classmethod
    def build(
        cls, documents: DataFrame, folder: str = "", block_bytes: int = _BLOCK_BYTES
    ) -> "SignatureIndex":
        """Build the index in a new ``folder``, or in scratch space by default. Texts are never truncated.

        Null and empty texts have no terms and never match. Duplicate rows are indexed as separate documents.
        """

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for chunk in (
                chunk
                for batch in batches
                for chunk in slice_batch_by_bytes(batch, "text", block_bytes)
            ):
                for start in range(0, len(chunk), _BLOCK_DOCUMENTS):
                    if block := build_block(
                        *chunk.slice(start, _BLOCK_DOCUMENTS).columns
                    ):
                        yield {name: [value] for name, value in block.items()}

        spark = documents.sparkSession
        folder = folder or f"{scratch_folder(documents.sparkSession)}/index"
        texts = documents.select(
            F.col("doc_id").cast("long"), sanitize_text(F.col("text")).alias("text")
        )
        # All signatures in a block have the same size, so sort to group documents of similar length.
        blocks = map_batches(
            texts.sortWithinPartitions(F.octet_length("text")),
            build_blocks,
            BLOCK_SCHEMA,
        )
        uniform_hash = (
            F.pmod(F.xxhash64("doc_ids", "lengths"), F.lit(2**52)) + 1
        ) / 2**52
        writer = blocks.withColumn(
            "wave", F.floor(-F.log(float(_WAVE_GROWTH), uniform_hash))
        ).write.partitionBy("wave")
        writer.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(folder)
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "SignatureIndex":
        blocks = spark.read.schema(f"{BLOCK_SCHEMA}, wave int").parquet(folder)
        n_terms = F.aggregate(
            "lengths", F.lit(0).cast("long"), lambda total, length: total + length
        )
        counts = blocks.agg(
            F.count("*"), F.sum(F.size("lengths")), F.sum(n_terms)
        ).first()
        return cls(blocks, *[count or 0 for count in counts])

    def search(
        self,
        queries: DataFrame,
        k: int = 50,
        ranking: BM25Ranking = BM25Ranking(),
        lot_queries: int = _LOT_QUERIES,
    ) -> DataFrame:
        """Return each query's top ``k`` positive-scoring documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

        ``queries`` must have ``item_id`` and ``text`` columns. Repeated query terms count once. Rows with the same id,
        including null, form one query, and a query without terms has no results. Ranks start at 1, with ties broken
        by ascending ``doc_id``, nulls last. The index is read once per batch of ``lot_queries`` queries.
        """
        spark = queries.sparkSession
        with workspace(spark) as folder:
            terms = F.explode(
                apply_text_udf(spark, _extract_terms, F.col("text"), "array<binary>")
            ).alias("term")
            query_terms = queries.select("item_id", terms).groupBy("item_id")
            query_terms = materialize(
                query_terms.agg(F.collect_set("term").alias("terms"))
            )
            n_queries, n_terms = query_terms.agg(
                F.count("*"), F.sum(F.size("terms"))
            ).first()
            n_batches = math.ceil(
                max(1, n_queries / lot_queries, (n_terms or 0) / _LOT_TERMS)
            )
            results = []
            for batch_index in range(n_batches):
                batch = query_terms.filter(
                    F.pmod(F.xxhash64("item_id"), F.lit(n_batches)) == batch_index
                ).toArrow()
                id_rows = [
                    {"query": i, "item_id": item_id}
                    for i, item_id in enumerate(batch["item_id"].to_pylist())
                ]
                id_lookup = create_small_dataframe(
                    spark,
                    id_rows,
                    f"query long, {query_terms.select('item_id').schema.toDDL()}",
                )
                hits = self._best_hits(
                    Queries.of(batch["terms"].combine_chunks()), k, ranking
                )
                results.append(hits.join(F.broadcast(id_lookup), "query"))
            doc_id = F.when(~F.col("is_unnamed"), F.col("doc_id")).alias("doc_id")
            return materialize(
                reduce(DataFrame.union, results).select(
                    "item_id", "rank", doc_id, "score"
                ),
                folder=folder,
            )

    def term_weights(self, terms: pa.Array) -> np.ndarray:
        """Return the IDF of each of the distinct ``terms``, scaled by 1000 and based on exact document frequencies."""
        broadcast_terms = self.blocks.sparkSession.sparkContext.broadcast(terms)

        def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            doc_freqs = np.zeros(len(broadcast_terms.value), np.int64)
            for block in _iter_rows(batches):
                term_ids = lookup_term_ids(broadcast_terms.value, block["vocabulary"])
                doc_freqs += np.frombuffer(block["document_counts"], "<u2")[
                    term_ids
                ] * (term_ids >= 0)
            yield {
                "term": np.flatnonzero(doc_freqs),
                "holders": doc_freqs[doc_freqs > 0],
            }

        counts = map_batches(
            self.blocks.select("vocabulary", "document_counts"),
            count_documents,
            "term int, holders long",
        )
        weights = np.zeros(len(terms), np.int64)
        for term_index, doc_freq in counts.groupBy("term").sum("holders").collect():
            weights[term_index] = math.floor(
                1000 * math.log((2 * self.n_documents + 2) / (2 * doc_freq + 1))
            )
        return weights

    def _best_hits(self, queries: Queries, k: int, ranking: BM25Ranking) -> DataFrame:
        top_hits = create_small_dataframe(
            self.blocks.sparkSession, [], f"{_HITS_SCHEMA}, rank int"
        )
        thresholds = np.zeros(len(queries), HIT_DTYPE)
        if not (len(queries) and self.n_blocks):
            return top_hits
        weights = self.term_weights(queries.terms)
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "is_unnamed", "doc_id")
        )
        first_wave = int(
            math.log(max(1, self.n_blocks / _FIRST_WAVE_BLOCKS), _WAVE_GROWTH)
        )
        for wave in range(first_wave, -1, -1):
            for kth_hit in top_hits.filter(F.col("rank") == k).drop("rank").collect():
                thresholds[kth_hit["query"]] = tuple(kth_hit)
            blocks = self.blocks.filter(F.least("wave", F.lit(first_wave)) == wave)
            hits = self._hits_above(
                thresholds, blocks, queries, weights, k, ranking
            ).union(top_hits.drop("rank"))
            top_hits = materialize(
                hits.withColumn("rank", rank).filter(F.col("rank") <= k)
            )
        return top_hits

    def _hits_above(
        self,
        thresholds: np.ndarray,
        blocks: DataFrame,
        queries: Queries,
        weights: np.ndarray,
        k: int,
        ranking: BM25Ranking,
    ) -> DataFrame:
        broadcast_state = blocks.sparkSession.sparkContext.broadcast(
            (queries, weights, thresholds)
        )
        corpus_size = self.n_documents, self.n_terms

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            queries, weights, thresholds = broadcast_state.value
            top_hits, thresholds = np.zeros(0, HIT_DTYPE), thresholds.copy()
            for block in _iter_rows(batches):
                length_norms = ranking.dampings(block["lengths"], *corpus_size)
                top_hits = BlockSearch(block, length_norms, queries, weights).improve(
                    top_hits, thresholds, k
                )
            yield {
                name: np.ascontiguousarray(top_hits[name]) for name in HIT_DTYPE.names
            }

        return map_batches(blocks, search_partition, _HITS_SCHEMA)


def _extract_terms(texts: pa.Array) -> pa.Array:
    words = Words.of(join_texts(texts), ALPHANUMERIC_TABLE)
    return pa.LargeListArray.from_arrays(
        words.bounds, words.vocabulary.take(words.codes)
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
