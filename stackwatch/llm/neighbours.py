"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each hash table's buckets are partitioned into cells of bounded size, with skewed buckets split across several.
A query is routed to the cells of the buckets it probes and scored exactly against those buckets, keeping the top k.
Identical queries are deduplicated. One table is searched first, and its results set a score threshold for the others.

Probe depth is tuned empirically: a bounded sample of the queries is searched by brute force, and probing is
widened until it would reach the target recall on that sample. Clustered embeddings need few buckets, while
uniformly distributed ones need many.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.llm.batches import (
    group_into_lists,
    counts_to_offsets,
    to_struct_array,
    run_starts,
    mix64,
)
from stackwatch.llm.cross_polytope import CrossPolytopeHash
from stackwatch.llm.lookups import join_skewed
from stackwatch.llm.plumbing import numbered, get_shuffle_partitions, workspace
from stackwatch.sources.scratch import materialize

_MATCHES_SCHEMA = "query_id long, found array<struct<vec_id: long, score: double>>"
_BLOCK_ROWS = 1024
_BLOCK_SCORES = 4_000_000
_MIN_CELL_ROWS = 2048
_FLOAT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class IndexSettings:
    """Settings for the LSH index.

    ``bucket_rows`` is the typical bucket size, and ``cell_bytes`` the approximate size of the index data per task.
    Probing is tuned to reach ``recall`` on a sample of at most ``sample_queries`` queries.
    """

    tables: int = 10
    bucket_rows: int = 32
    cell_bytes: int = 32 * 2**20
    recall: float = 0.97
    sample_queries: int = 200
    seed: int = 42


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, ``vec_id`` and the exact ``score``.

    Both inputs have ``vec_id`` and ``embedding``, and a query never matches its own id. Ties go to the smaller id.
    A query whose probes find too few matches falls back to a full scan, so it gets all rows if there are fewer than
    ``k``. Rows with a null id, or a vector that is null, empty, zero or not all finite, are ignored. Shorter
    vectors are zero-padded. Duplicate ids count once, with their best score.
    """
    spark = vectors.sparkSession
    with workspace(spark) as output_dir:
        queries = materialize(_filter_valid_vectors(queries))
        # Among identical vectors, only the first k plus the query's own can affect the result.
        row_num = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
        vectors = materialize(
            _filter_valid_vectors(vectors)
            .withColumn("place", row_num)
            .filter(F.col("place") <= k + 1)
            .drop("place")
        )
        distinct_queries = queries.groupBy("embedding").agg(F.count("*").alias("uses"))
        distinct_queries = materialize(
            numbered(distinct_queries, "vec_id", "embedding")
        )
        # Fetch one extra match, because each query that shares a vector may have to exclude itself.
        neighbours = _Index.of(vectors, queries, k + 1, settings).search(
            distinct_queries.select("vec_id", "embedding"), settings
        )
        matches = F.collect_list(F.struct("vec_id", "score")).alias("found")
        results = (
            neighbours.groupBy(F.col("query_id").alias("vec_id"))
            .agg(matches)
            .join(distinct_queries, "vec_id")
            .drop("vec_id")
        )
        query_rows = queries.withColumnRenamed("vec_id", "query_id")
        row_bytes = 8 * F.size("embedding") + 32 * (k + 1)
        joined = join_skewed(
            query_rows,
            materialize(results),
            ["embedding"],
            ["query_id"],
            extra_bytes=row_bytes,
        )
        non_self_matches = joined.select("query_id", F.inline("found")).filter(
            "vec_id != query_id"
        )
        return materialize(_best(non_self_matches, k), folder=output_dir)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    precision = (
        "float" if dict(rows.dtypes)["embedding"] == "array<float>" else "double"
    )
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{precision}>")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    return rows.filter(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    ).distinct()


def _best(scored: DataFrame, k: int) -> DataFrame:
    deduplicated = (
        scored.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return deduplicated.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _random_keys(values: np.ndarray) -> np.ndarray:
    return (mix64(values) >> np.uint64(2)).astype(np.int64)


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BLOCK_ROWS)
        for batch in batches
        for start in range(0, len(batch), _BLOCK_ROWS)
    )


@dataclass(frozen=True)
class _IndexLayout:
    """Index metadata needed by each task. ``crowded`` maps each skewed bucket to its number of splits."""

    hasher: CrossPolytopeHash
    dimension: int
    k: int
    cells_per_table: int
    crowded: dict[tuple[int, int], int]

    def matrix(self, embeddings: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(embeddings), self.dimension))
        matrix[
            np.arange(self.dimension) < embeddings.value_lengths().to_numpy()[:, None]
        ] = embeddings.flatten()
        return matrix

    def cells(self, table: int, buckets: np.ndarray, salts: np.ndarray) -> np.ndarray:
        return (
            table * self.cells_per_table
            + (_random_keys(buckets) + salts) % self.cells_per_table
        )

    def n_parts(self, table: int, buckets: np.ndarray) -> np.ndarray:
        unique_buckets, inverse = np.unique(buckets, return_inverse=True)
        return np.array(
            [self.crowded.get((table, bucket), 1) for bucket in unique_buckets.tolist()]
        )[inverse]

    def homes(self, rows: pa.RecordBatch, table: int) -> pa.RecordBatch:
        """Assign each indexed vector to its cell and bucket."""
        buckets = rows["buckets"].flatten().to_numpy().reshape(len(rows), -1)[:, table]
        salts = _random_keys(rows["vec_id"].to_numpy()) % self.n_parts(table, buckets)
        return self._addressed(
            rows, np.arange(len(rows)), self.cells(table, buckets, salts), buckets
        )

    def visits(
        self, rows: pa.RecordBatch, table: int, min_affinity: float | None
    ) -> pa.RecordBatch:
        """Route each query to its cells, with the buckets to probe in each. Bucket -1 means all buckets."""
        if min_affinity is None:
            query_idx, cells = np.divmod(
                np.arange(len(rows) * self.cells_per_table), self.cells_per_table
            )
            return self._addressed(rows, query_idx, cells, np.full(len(cells), -1))
        query_idx, buckets = self.hasher.probes(
            self.matrix(rows["embedding"]), table, min_affinity
        )
        n_parts = self.n_parts(table, buckets)
        probe_idx = np.repeat(np.arange(len(buckets)), n_parts)
        cells = self.cells(
            table,
            buckets[probe_idx],
            np.arange(len(probe_idx)) - counts_to_offsets(n_parts)[probe_idx],
        )
        return self._addressed(rows, query_idx[probe_idx], cells, buckets[probe_idx])

    @staticmethod
    def _addressed(
        rows: pa.RecordBatch,
        row_idx: np.ndarray,
        cells: np.ndarray,
        buckets: np.ndarray,
    ) -> pa.RecordBatch:
        group_keys = cells * len(rows) + row_idx
        order = np.argsort(group_keys, kind="stable")
        group_starts = run_starts(group_keys[order])
        bucket_lists = pa.ListArray.from_arrays(
            np.r_[group_starts, len(order)].astype(np.int32), buckets[order]
        )
        routed = rows.select(["vec_id", "embedding", "bar"]).take(
            row_idx[order[group_starts]]
        )
        return routed.append_column(
            "cell", pa.array(cells[order[group_starts]])
        ).append_column("buckets", bucket_lists)

    def search_cells(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Buffer each cell's vectors and stream its queries against them. Input is sorted by cell, vectors first."""

        def iter_segments() -> Iterator[tuple[int, pa.RecordBatch]]:
            for batch in _iter_blocks(batches):
                keys = 2 * batch["cell"].to_numpy() + batch["is_query"].to_numpy()
                for start, end in pairwise([*run_starts(keys), len(batch)]):
                    yield keys[start], batch[start:end]

        buffered_key, cell = None, None
        for key, group in groupby(iter_segments(), lambda segment: segment[0]):
            if key % 2 == 0:
                buffered_key = key
                cell = _Cell.of(
                    pa.concat_batches([segment for _, segment in group]), self
                )
            elif buffered_key == key - 1:
                for _, segment in group:
                    yield from cell.search(segment)


@dataclass(frozen=True)
class _Cell:
    """Indexed vectors, sorted by bucket."""

    layout: _IndexLayout
    buckets: np.ndarray
    ids: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch, layout: _IndexLayout) -> "_Cell":
        buckets = rows["buckets"].flatten().to_numpy()
        order = np.argsort(buckets)
        rows = rows.take(order)
        return cls(
            layout,
            buckets[order],
            rows["vec_id"].to_numpy(),
            layout.matrix(rows["embedding"]),
        )

    def search(self, queries: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        buckets = queries["buckets"].flatten().to_numpy()
        query_idx = np.repeat(
            np.arange(len(queries)), queries["buckets"].value_lengths()
        )
        starts = np.searchsorted(self.buckets, buckets)
        sizes = np.where(
            buckets < 0,
            len(self.ids),
            np.searchsorted(self.buckets, buckets, "right") - starts,
        )
        candidate_counts = np.bincount(query_idx, sizes).astype(np.int64)
        if len(queries) > 1 and len(queries) * candidate_counts.max() > _BLOCK_SCORES:
            yield from self.search(queries[: len(queries) // 2])
            yield from self.search(queries[len(queries) // 2 :])
        elif candidate_counts.any():
            points = self.layout.matrix(queries["embedding"])
            scores = np.full((len(queries), candidate_counts.max()), -np.inf)
            candidate_idx = np.full(scores.shape, -1, np.int32)
            column_offsets = (
                counts_to_offsets(sizes)[:-1]
                - counts_to_offsets(candidate_counts)[query_idx]
            )
            by_bucket = np.flatnonzero(sizes)[
                np.argsort(starts[sizes > 0], kind="stable")
            ]
            for probes in np.split(by_bucket, run_starts(starts[by_bucket])[1:]):
                start = starts[probes[0]]
                size = sizes[probes[0]]
                query_rows = query_idx[probes]
                positions = query_rows[:, None], column_offsets[
                    probes, None
                ] + np.arange(size)
                scores[positions] = (
                    points[query_rows] @ self.vectors[start : start + size].T
                )
                candidate_idx[positions] = np.arange(start, start + size)
            yield self._reranked(queries, points, scores, candidate_idx)

    def _reranked(
        self,
        queries: pa.RecordBatch,
        points: np.ndarray,
        scores: np.ndarray,
        candidate_idx: np.ndarray,
    ) -> pa.RecordBatch:
        """Return the top k candidates that meet each query's score threshold (``bar``).

        Scores are recomputed with a fixed summation order, so they are identical across tasks.
        """
        k = self.layout.k
        ids = queries["vec_id"].to_numpy()
        is_valid = candidate_idx >= 0
        threshold = np.partition(scores, -min(k, scores.shape[1]), axis=1)[
            :, -min(k, scores.shape[1])
        ]
        threshold = np.maximum(threshold, queries["bar"].to_numpy())
        tolerance = 1e-12 * np.abs(points).sum(axis=1) * np.abs(self.vectors).max()
        query_idx, columns = np.nonzero(
            is_valid & ~(scores < (threshold - tolerance)[:, None])
        )
        selected = candidate_idx[query_idx, columns]
        exact_scores = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(points.T, self.vectors.T):
            exact_scores += query_coords[query_idx] * vector_coords[selected]
        order = np.lexsort((self.ids[selected], -exact_scores, query_idx))
        order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        matches = group_into_lists(
            to_struct_array(
                vec_id=self.ids[selected[order]], score=exact_scores[order]
            ),
            query_idx[order],
            len(ids),
        )
        return pa.record_batch({"query_id": ids, "found": matches})


@dataclass(frozen=True)
class _Index:
    """A distributed LSH index. ``hashed`` holds every vector with its bucket in each hash table."""

    hashed: DataFrame
    layout: _IndexLayout

    @classmethod
    def of(
        cls, vectors: DataFrame, queries: DataFrame, k: int, settings: IndexSettings
    ) -> "_Index":
        n_rows = vectors.count()
        tables = range(settings.tables)
        dimension = (
            vectors.union(queries).agg(F.max(F.size("embedding"))).first()[0] or 1
        )
        hasher = CrossPolytopeHash.random(
            dimension, settings.tables, n_rows / settings.bucket_rows, settings.seed
        )
        cells_for_parallelism = min(
            2 * get_shuffle_partitions(vectors.sparkSession) / settings.tables,
            n_rows / _MIN_CELL_ROWS,
        )
        n_cells = math.ceil(
            max(1, cells_for_parallelism, 8 * dimension * n_rows / settings.cell_bytes)
        )
        base_layout = _IndexLayout(hasher, dimension, k, n_cells, {})

        def add_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _iter_blocks(batches):
                matrix = base_layout.matrix(rows["embedding"])
                buckets = np.column_stack(
                    [hasher.buckets(matrix, table) for table in tables]
                )
                yield rows.append_column("buckets", pa.array(list(buckets)))

        hashed = materialize(
            vectors.mapInArrow(
                add_buckets, f"{vectors.schema.toDDL()}, buckets array<long>"
            )
        )
        bucket_sizes = (
            hashed.select(F.posexplode("buckets").alias("table", "bucket"))
            .groupBy("table", "bucket")
            .count()
        )
        # Only buckets larger than half a cell are split, so at most two per cell are collected.
        n_parts = F.least(
            F.ceil(
                F.col("count") / max(4 * settings.bucket_rows, n_rows / n_cells / 2)
            ),
            F.lit(n_cells),
        )
        skewed_buckets = (
            bucket_sizes.select("table", "bucket", n_parts.alias("parts"))
            .filter("parts > 1")
            .collect()
        )
        return cls(
            hashed,
            replace(
                base_layout,
                crowded={(row.table, row.bucket): row.parts for row in skewed_buckets},
            ),
        )

    def tuned_affinity(self, queries: DataFrame, settings: IndexSettings) -> float:
        """Return the probe affinity threshold at which a sample of the queries reaches the target recall."""
        layout = self.layout
        sample_key = F.xxhash64(F.lit(settings.seed), "vec_id", "embedding")
        sample = materialize(queries.orderBy(sample_key).limit(settings.sample_queries))
        sample_table = (
            sample.withColumns({"buckets": F.array(F.lit(-1)), "bar": F.lit(-math.inf)})
            .toArrow()
            .combine_chunks()
        )

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batches:
                for batch in sample_table.to_batches():
                    yield from _Cell.of(rows, layout).search(batch)

        matches = self.hashed.withColumn("buckets", F.array(F.lit(0))).mapInArrow(
            brute_force_search, _MATCHES_SCHEMA
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        ground_truth = (
            matches.select("query_id", F.inline("found"))
            .withColumn("place", rank)
            .filter(F.col("place") <= layout.k)
        )
        pairs = self.hashed.join(F.broadcast(ground_truth), "vec_id")
        pairs, vector_cols = pairs.join(
            F.broadcast(sample.toDF("query_id", "query")), "query_id"
        ), ("query", "embedding")
        pairs = (
            pairs.groupBy("query_id", "vec_id")
            .agg(*[F.max(name).alias(name) for name in vector_cols])
            .toArrow()
        )
        if not len(pairs):
            return math.inf
        affinities = layout.hasher.affinities(
            *[layout.matrix(pairs[name].combine_chunks()) for name in vector_cols]
        )
        return (
            float(np.quantile(affinities, 1 - settings.recall, method="lower"))
            - _FLOAT_TOLERANCE
        )

    def search(self, queries: DataFrame, settings: IndexSettings) -> DataFrame:
        """Return the top k matches in the probed buckets, with a full scan of one table if those hold too few."""
        k = self.layout.k
        min_affinity = self.tuned_affinity(queries, settings)

        def add_thresholds(matches: DataFrame) -> DataFrame:
            thresholds = matches.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS bar"
            )
            return queries.join(thresholds, "vec_id", "left").withColumn(
                "bar", F.coalesce("bar", F.lit(-math.inf))
            )

        def merge_top_k(matches: DataFrame, candidates: DataFrame) -> DataFrame:
            return materialize(_best(matches.drop("rank").union(candidates), k))

        initial_queries = queries.withColumn("bar", F.lit(-math.inf))
        matches = materialize(
            _best(self._candidates(initial_queries, range(1), min_affinity), k)
        )
        if settings.tables > 1:
            matches = merge_top_k(
                matches,
                self._candidates(
                    add_thresholds(matches), range(1, settings.tables), min_affinity
                ),
            )
        incomplete = materialize(
            add_thresholds(matches).filter(F.col("bar") == -math.inf)
        )
        return (
            matches
            if incomplete.isEmpty()
            else merge_top_k(matches, self._candidates(incomplete, range(1), None))
        )

    def _candidates(
        self, queries: DataFrame, tables: range, min_affinity: float | None
    ) -> DataFrame:
        """Return the top matches that meet the query's score threshold (``bar``) from each cell it probes."""
        layout, spark = self.layout, queries.sparkSession

        def route_to_cells(
            rows: DataFrame, route_fn: Callable, is_query: int
        ) -> DataFrame:
            def route_partition(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                return (
                    route_fn(block, table)
                    for block in _iter_blocks(batches)
                    for table in tables
                )

            ddl = f"vec_id long, embedding {dict(rows.dtypes)['embedding']}, bar double, cell long, buckets array<long>"
            return rows.mapInArrow(route_partition, ddl).withColumn(
                "is_query", F.lit(is_query)
            )

        routed_queries = route_to_cells(
            queries, lambda block, table: layout.visits(block, table, min_affinity), 1
        )
        n_tasks = min(
            get_shuffle_partitions(spark), len(tables) * layout.cells_per_table
        )
        combined = route_to_cells(
            self.hashed.withColumn("bar", F.lit(0.0)), layout.homes, 0
        ).union(routed_queries)
        combined = combined.repartitionById(
            n_tasks, F.pmod("cell", n_tasks).cast("int")
        )
        matches = combined.sortWithinPartitions("cell", "is_query").mapInArrow(
            layout.search_cells, _MATCHES_SCHEMA
        )
        return matches.select("query_id", F.inline("found"))
