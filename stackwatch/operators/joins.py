"""Skew-resistant joins with bounded broadcast sizes.

The as-of and interval joins use a single sort instead of a Cartesian product within each key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.operators.relational import union_all
from stackwatch.operators.series import (
    RunningAggregate,
    Series,
    last_non_null,
    row_count,
    total,
)
from stackwatch.sources.scratch import materialize

MAX_BROADCAST_SETTING = "spark.stackwatch.lookup.maxBroadcastRows"

_DEFAULT_MAX_BROADCAST_ROWS = 50_000
_PREFILTER_BUCKETS = 2**22
# If no key has more interval edges (starts and ends) than this, a linear scan of preceding edges is cheap enough.
_MAX_EDGES_FOR_SEARCH = 64


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small.

    The lookup table is counted first, so materialize it if it is expensive to compute. If it is small, it is
    broadcast. Otherwise both sides are shuffled, and the rows of any hot key are range-partitioned by ``spread_by``.
    """
    if lookup.count() <= int(
        rows.sparkSession.conf.get(
            MAX_BROADCAST_SETTING, str(_DEFAULT_MAX_BROADCAST_ROWS)
        )
    ):
        return rows.join(F.broadcast(lookup), list(keys), how)
    # Without the hint, Spark would still broadcast a table that is small only while it is compressed.
    return Series.of(rows, keys, spread_by).join(lookup.hint("merge"), how).rows


def prefilter(
    rows: DataFrame, row_keys: Sequence[Column | str], target_keys: DataFrame
) -> DataFrame:
    """Drop most rows whose keys are not in ``target_keys``, without shuffling ``rows``. Matches are always kept.

    Keys are hashed into a fixed number of buckets, which bounds the broadcast size. The false positive rate
    grows with the number of target keys, so this is only an optimization ahead of an exact filter or join.
    """

    def hash_bucket(keys: Sequence[Column | str]) -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(_PREFILTER_BUCKETS))

    buckets = target_keys.select(
        hash_bucket(target_keys.columns).alias("_bucket")
    ).distinct()
    return rows.join(
        F.broadcast(buckets), hash_bucket(row_keys) == F.col("_bucket"), "left_semi"
    )


def asof_join(
    rows: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    tiebreak: Sequence[str] = (),
    drop_copies: bool = False,
    running: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Join each row to the value columns of its key's latest update at or before ``time``.

    These columns are null if there is no such update. ``tiebreak`` orders updates with the same time.
    Two options reuse the join's sort at no extra cost: ``drop_copies`` deduplicates identical rows, and
    ``running`` adds running aggregates over the columns of ``rows``, which are null on update rows.
    """
    running = running or {}
    value_cols = [
        name for name in updates.columns if name not in (*keys, time, *tiebreak)
    ]
    tiebreak_cols = {f"_tie_{name}": F.col(name) for name in tiebreak}
    packed_updates = updates.withColumns(
        {"_is_row": F.lit(False), **tiebreak_cols, "_update": F.struct(*value_cols)}
    )
    unioned = union_all(
        [
            rows.withColumn("_is_row", F.lit(True)),
            packed_updates.select(*keys, time, "_is_row", *tiebreak_cols, "_update"),
        ]
    )
    series = Series.of(
        unioned, keys, [time, "_is_row", *tiebreak_cols], drop_copies=drop_copies
    )
    forward_filled = series.running(
        _known=last_non_null(F.col("_update")), **running
    ).rows
    return forward_filled.filter("_is_row").select(
        *dict.fromkeys([*rows.columns, *running]), "_known.*"
    )


def interval_join(
    rows: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    *,
    start: str,
    end: str,
    identity: str,
    drop_copies: bool = False,
    running: Mapping[str, RunningAggregate] | None = None,
) -> DataFrame:
    """Join each row to the interval with the same key that covers its time, without row fan-out.

    An interval covers ``start <= time < end``; a null end is unbounded. The ``cover`` struct holds the covering
    interval with the latest start, with ties broken by the greatest ``identity`` (unique within a key), or null
    if there is none. ``n_covering`` counts all covering intervals. See ``asof_join`` for the last two options.
    """
    edges = _interval_edges(intervals, keys, time, start, end, identity)
    series = Series.of(edges, keys, [time, "_identity"])
    numbered_edges = series.running(
        _edge=row_count(), n_covering=total(F.col("_change"))
    )
    if series.longest <= _MAX_EDGES_FOR_SEARCH:
        timeline = _resolve_intervals_by_search(numbered_edges.rows, keys, time, end)
    else:
        timeline = materialize(
            _resolve_intervals_by_blocks(
                materialize(numbered_edges.rows), keys, series.longest
            )
        )
    timeline = timeline.select(*keys, time, "_edge", "cover", "n_covering")
    joined = asof_join(
        rows,
        timeline,
        keys,
        time,
        tiebreak=["_edge"],
        drop_copies=drop_copies,
        running=running,
    )
    return joined.withColumn("n_covering", F.coalesce("n_covering", F.lit(0)))


def _interval_edges(
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: str,
    end: str,
    identity: str,
) -> DataFrame:
    """Explode intervals into one row per start and end. ``_interval`` is a struct that sorts by priority."""
    value_cols = [
        name for name in intervals.columns if name not in (*keys, start, identity)
    ]
    endpoints = F.array(
        F.struct(F.col(start).alias(time), F.lit(1).alias("_change")),
        F.struct(F.col(end).alias(time), F.lit(-1).alias("_change")),
    )
    return (
        intervals.filter(F.col(end).isNull() | (F.col(end) > F.col(start)))
        .select(
            *keys,
            F.col(identity).alias("_identity"),
            F.struct(start, identity, *value_cols).alias("_interval"),
            F.inline(endpoints),
        )
        .filter(F.col(time).isNotNull())
    )


def _resolve_intervals_by_search(
    edges: DataFrame, keys: Sequence[str], time: str, end: str
) -> DataFrame:
    """Find the highest-priority active interval after each edge by linear scan. Every key must have few edges."""
    running_window = Window.partitionBy(*keys).orderBy(time, "_identity")
    with_started = edges.withColumn(
        "_started", F.collect_list("_interval").over(running_window)
    )
    active_intervals = F.filter(
        "_started",
        lambda interval: interval[end].isNull() | (interval[end] > F.col(time)),
    )
    return with_started.withColumn("cover", F.array_max(active_intervals))


def _resolve_intervals_by_blocks(
    edges: DataFrame, keys: Sequence[str], max_edges: int
) -> DataFrame:
    """Find the highest-priority active interval after each edge, using O(n log n) rows regardless of overlap.

    As in a segment tree, edge numbers are grouped into aligned blocks of size 1, 2, 4, ... An interval decomposes
    into at most two blocks per size, and an edge lies in one block per size, so an equi-join on the block matches them.
    """
    n_levels = max_edges.bit_length()
    block_sizes = F.explode(F.lit([2**level for level in range(n_levels)])).alias(
        "_size"
    )

    def edge_number(change: int) -> Column:
        return F.max(F.when(F.col("_change") == change, F.col("_edge")))

    edge_ranges = edges.groupBy(*keys, "_identity").agg(
        F.first("_interval").alias("_interval"),
        edge_number(1).alias("_from"),
        F.coalesce(edge_number(-1), F.lit(2**n_levels)).alias("_until"),
    )
    # Within a range, only the first and last blocks can lack the sibling needed to form a parent block.
    first_block = F.expr("(_from + _size - 1) div _size")
    last_block = F.expr("_until div _size - 1")
    unpaired_blocks = F.array_compact(
        F.array(
            F.when(first_block % 2 == 1, first_block),
            F.when(last_block % 2 == 0, last_block),
        )
    )
    block_keys = [*keys, "_size", "_block"]
    top_interval_per_block = (
        edge_ranges.select("*", block_sizes)
        .filter(first_block <= last_block)
        .withColumn("_block", F.explode(unpaired_blocks))
        .groupBy(*block_keys)
        .agg(F.max("_interval").alias("cover"))
    )
    # Force a sort-merge join: Spark's size estimates ignore the explode on each side, so it might broadcast one.
    top_interval_per_edge = (
        edges.select(*keys, "_edge", block_sizes)
        .filter("_size <= _edge")
        .withColumn("_block", F.expr("_edge div _size"))
        .join(top_interval_per_block.hint("merge"), block_keys)
        .groupBy(*keys, "_edge")
        .agg(F.max("cover").alias("cover"))
    )
    return edges.join(top_interval_per_edge, [*keys, "_edge"], "left")
