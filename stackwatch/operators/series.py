"""Exact window operations on ordered series that stay parallel under key skew.

A plain window sends all rows of a key to one task. ``Series.of`` therefore counts the rows per key
first. If every series is small relative to an average partition, it uses plain windows. Otherwise it
samples range boundaries, and windows run on the slices between them:

* running and overall aggregates are combined with one partial aggregate row per slice;
* lags, leads and trailing frames copy the few overlap rows they need from the adjacent slice.

Without slicing, the rows are shuffled once. With it, each set of partial aggregates or overlap rows costs an
extra scan, and a shuffle of the sliced series only. Slicing only distributes the work and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stackwatch.operators.cuts import SliceBoundaries, SliceSizing
from stackwatch.operators.relational import expand_struct

WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]

# Internal columns: a row's slice ID, whether its series continues in the next slice or resumes from the
# previous one, and whether the row is an overlap row copied from an adjacent slice.
_SLICE = "_slice"
_CONTINUES = "_continues"
_RESUMES = "_resumes"
_BORROWED = "_borrowed"
# Whether a row's series is sliced. Also a window partition column, so Spark can push filters on it below the windows.
_IS_CUT = "_is_cut"


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` whose partial results from an earlier and a later slice can be combined."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    needs_order: bool = False

    def of_group(self, sort_key: Column) -> Column:
        """Return the aggregate expression for a ``groupBy``, where row order is not guaranteed."""
        if self.needs_order:
            return F.max_by(self.value, F.when(self.value.isNotNull(), sort_key))
        return self.aggregate(self.value)


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value, F.sum, lambda earlier, later: F.coalesce(earlier + later, later, earlier)
    )


def row_count() -> RunningAggregate:
    return total(F.lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, F.least)


def last_non_null(value: Column) -> RunningAggregate:
    """Return an aggregate that takes the last non-null value."""
    return RunningAggregate(
        value,
        lambda column: F.last(column, ignorenulls=True),
        lambda earlier, later: F.coalesce(later, earlier),
        needs_order=True,
    )


def _series_key_fields(keys: Sequence[str]) -> list[Column | str]:
    """Return the fields that identify a series. A table without keys is one series with a constant key."""
    return list(keys) or [F.lit(0).alias("_table")]


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``keys`` and sorted by ``order``. Transformations return a new ``Series``."""

    _rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    longest: int
    _reach: int
    _has_copies: bool
    _cuts: SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        *,
        drop_copies: bool = False,
        reach: int = 1,
        sized_like: DataFrame | None = None,
    ) -> Series:
        """Count the rows per key in ``df`` and slice any series that is too large for one task.

        This scans the key columns eagerly. If ``df`` is expensive to compute, materialize it first, or pass a
        cheaper table with the same keys and order values as ``sized_like``. Without ``keys`` the table
        is one series. ``drop_copies`` removes exact duplicates; rows with equal key and order values
        must then be identical. ``reach`` is the maximum row offset that ``look_back`` or
        ``look_ahead`` will need.
        """
        sizing_df = df if sized_like is None else sized_like
        key_counts = sizing_df.groupBy(*keys).agg(F.count("*").alias("_size"))
        n_rows, max_length = (
            size or 0
            for size in key_counts.agg(F.sum("_size"), F.max("_size")).collect()[0]
        )
        series = cls(df, tuple(keys), tuple(order), max_length, reach, drop_copies)
        sizing = SliceSizing.for_table(df.sparkSession, n_rows)
        if max_length <= sizing.whole_rows:
            return (
                series
                if keys
                else series._cut_at(
                    SliceBoundaries.none(df, series._name, series._point)
                )
            )
        return series._cut_at(
            SliceBoundaries.choose(
                sizing_df, series._name, series._point, sizing.slice_rows, reach
            )
        )

    @property
    def rows(self) -> DataFrame:
        return self._without_copies()._rows.drop(_SLICE, _CONTINUES, _RESUMES, _IS_CUT)

    def sliced(self, slice_col: str) -> DataFrame:
        """Return the rows with their slice ID (0 for an unsliced series), without shuffling. Duplicates may remain."""
        slice_id = (
            F.when(F.col(_IS_CUT), F.col(_SLICE)).otherwise(0)
            if self._cuts
            else F.lit(0)
        )
        return self._rows.withColumn(slice_col, slice_id).drop(
            _SLICE, _CONTINUES, _RESUMES, _IS_CUT
        )

    def running(self, **folds: RunningAggregate) -> Series:
        """Add cumulative aggregates of the series, up to and including each row."""
        return self.aggregate(running=folds, overall={})

    def overall(self, **folds: RunningAggregate) -> Series:
        """Add aggregates of the whole series to each of its rows."""
        return self.aggregate(running={}, overall=folds)

    def numbered(self, row_number_col: str, length_col: str) -> Series:
        """Add each row's 1-based row number within its series, and the length of that series."""
        return self.aggregate(
            running={row_number_col: row_count()}, overall={length_col: row_count()}
        )

    def aggregate(
        self,
        running: Mapping[str, RunningAggregate],
        overall: Mapping[str, RunningAggregate],
    ) -> Series:
        """Add running and overall aggregates together."""
        series = self._without_copies()

        def build_window_exprs(
            window: WindowSpec,
            running_end: int,
            get_value: Callable[[str, RunningAggregate], Column],
        ) -> dict[str, Column]:
            return {
                name: agg.aggregate(get_value(name, agg)).over(
                    window.rowsBetween(Window.unboundedPreceding, frame_end)
                )
                for aggs, frame_end in (
                    (running, running_end),
                    (overall, Window.unboundedFollowing),
                )
                for name, agg in aggs.items()
            }

        df = series._rows.withColumns(
            build_window_exprs(
                self._window, Window.currentRow, lambda _, agg: agg.value
            )
        )
        if not self._is_cut:
            return replace(series, _rows=df)

        cross_slice_exprs = build_window_exprs(
            Window.partitionBy("_name").orderBy("_part"),
            -1,
            lambda name, _: F.col(name),
        )
        summaries = series._per_slice({**running, **overall}).select(
            "_name",
            "_part",
            F.struct(
                *[value.alias(name) for name, value in cross_slice_exprs.items()]
            ).alias("_others"),
        )
        join_condition = (F.col("_part") == F.col(_SLICE)) & (
            F.col("_name") == self._name
        )
        # Safe to broadcast: there are at most two summary rows per boundary.
        df = df.join(F.broadcast(summaries), join_condition, "left")
        final_exprs = {
            name: agg.combine(F.col("_others")[name], F.col(name))
            for name, agg in running.items()
        }
        final_exprs |= {
            name: F.coalesce(F.col("_others")[name], name) for name in overall
        }
        return replace(
            series, _rows=df.withColumns(final_exprs).drop("_name", "_part", "_others")
        )

    def look_back(self, transform: WindowTransform, start: str | None = None) -> Series:
        """Apply ``transform`` to add columns over a window with access to up to ``reach`` preceding rows.

        If given, ``start`` names a column added beforehand, holding the series' minimum of the first order column.
        """
        if start:
            return self.look_back(
                lambda df, window: transform(self._with_start(df, start), window)
            )
        return self._with_neighbours(
            transform, _CONTINUES, [F.desc(name) for name in self.order], step=1
        )

    def look_ahead(self, transform: WindowTransform) -> Series:
        """Apply ``transform`` to add columns over a window with access to up to ``reach`` following rows."""
        return self._with_neighbours(
            transform, _RESUMES, [F.asc(name) for name in self.order], step=-1
        )

    def previous(self, **values: Column | str) -> Series:
        """Add values from the previous row (lag); null on the first row."""
        return self.look_back(
            lambda df, window: df.withColumns(
                {name: F.lag(value).over(window) for name, value in values.items()}
            )
        )

    def following(self, **values: Column | str) -> Series:
        """Add values from the next row (lead); null on the last row."""
        return self.look_ahead(
            lambda df, window: df.withColumns(
                {name: F.lead(value).over(window) for name, value in values.items()}
            )
        )

    def join(self, other: DataFrame, how: str = "inner") -> Series:
        """Join ``other`` on the series keys, replicating its rows for each slice of a sliced series."""
        if boundaries := self._cuts:
            columns, series_key = other.columns, self._name
            other = boundaries.with_count(
                other,
                "_first",
                boundaries.name_type,
                lambda boundary: boundary < series_key,
            )
            other = boundaries.with_count(
                other,
                "_last",
                boundaries.name_type,
                lambda boundary: boundary <= series_key,
            )
            is_sliced = (F.col("_first") < F.col("_last")).alias(_IS_CUT)
            other = other.select(
                *columns,
                is_sliced,
                F.explode(F.sequence("_first", "_last")).alias(_SLICE),
            )
        return replace(self, _rows=self._rows.join(other, self._partition, how))

    @property
    def _name(self) -> Column:
        return F.struct(*_series_key_fields(self.keys))

    @property
    def _point(self) -> Column:
        return F.struct(*_series_key_fields(self.keys), *self.order)

    @property
    def _is_cut(self) -> bool:
        return bool(self._cuts and self._cuts.points)

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, _SLICE, _IS_CUT] if self._cuts else list(self.keys)

    @property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._partition).orderBy(*self.order)

    def _cut_at(self, boundaries: SliceBoundaries) -> Series:
        # Duplicates of a row cannot be split across slices. If they alone would fill one, deduplicate map-side.
        deduplicate_first = self._has_copies and boundaries.has_hot_point
        df = (self._rows.distinct() if deduplicate_first else self._rows).withColumn(
            "_point", self._point
        )
        df = boundaries.with_count(
            df,
            "_passed",
            boundaries.point_type,
            lambda boundary: boundary <= F.col("_point"),
        )
        slice_id = F.col("_passed")
        continues, resumes = (
            boundaries.name_at(index).eqNullSafe(self._name)
            for index in (slice_id, slice_id - 1)
        )
        slice_info = F.struct(
            slice_id.alias(_SLICE),
            continues.alias(_CONTINUES),
            resumes.alias(_RESUMES),
            (continues | resumes).alias(_IS_CUT),
        )
        df = expand_struct(df, slice_info).drop("_point", "_passed")
        return replace(
            self,
            _rows=df,
            _cuts=boundaries,
            _has_copies=self._has_copies and not deduplicate_first,
        )

    def _without_copies(self) -> Series:
        """Deduplicate using the sort that the next window needs anyway, avoiding a separate shuffle."""
        if not self._has_copies:
            return self
        is_first_occurrence = F.rank().over(self._window) == F.row_number().over(
            self._window
        )
        deduplicated = (
            self._rows.withColumn("_original", is_first_occurrence)
            .filter("_original")
            .drop("_original")
        )
        return replace(self, _rows=deduplicated, _has_copies=False)

    def _per_slice(self, folds: Mapping[str, RunningAggregate]) -> DataFrame:
        """Return one row of partial aggregates per slice (``_part``) of each sliced series."""
        return (
            self._rows.filter(_IS_CUT)
            .groupBy(*self._partition, _RESUMES)
            .agg(
                *[
                    agg.of_group(F.struct(*self.order)).alias(name)
                    for name, agg in folds.items()
                ]
            )
            .withColumn(
                "_name", self._cuts.name_at(F.col(_SLICE) - F.col(_RESUMES).cast("int"))
            )
            .withColumnRenamed(_SLICE, "_part")
        )

    def _with_start(self, df: DataFrame, start_col: str) -> DataFrame:
        """Add each series' start. Duplicates and overlap rows do not affect a minimum, so ``df`` needs no extra shuffle."""
        earliest = F.min(self.order[0])
        slice_start = earliest.over(
            self._window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        if not self._is_cut:
            return df.withColumn(start_col, slice_start)
        series_starts = (
            self._rows.filter(_IS_CUT)
            .groupBy(self._name.alias("_name"))
            .agg(earliest.alias("_earliest"))
        )
        # Safe to broadcast: there is at most one start row per boundary.
        df = df.join(F.broadcast(series_starts), F.col("_name") == self._name, "left")
        return df.withColumn(start_col, F.coalesce("_earliest", slice_start)).drop(
            "_name", "_earliest"
        )

    def _with_neighbours(
        self,
        transform: WindowTransform,
        overlap_flag_col: str,
        nearest_first: list[Column],
        step: int,
    ) -> Series:
        if not self._is_cut:
            series = self._without_copies()
            return replace(series, _rows=transform(series._rows, self._window))
        distance = F.dense_rank().over(
            Window.partitionBy(*self._partition).orderBy(*nearest_first)
        )
        overlap_rows = (
            self._rows.filter(F.col(_IS_CUT) & F.col(overlap_flag_col))
            .withColumn("_distance", distance)
            .filter(F.col("_distance") <= self._reach)
            .drop("_distance")
            .withColumns({_SLICE: F.col(_SLICE) + step, _BORROWED: F.lit(True)})
        )
        padded = replace(
            self,
            _rows=self._rows.withColumn(_BORROWED, F.lit(False)).unionByName(
                overlap_rows
            ),
        )._without_copies()
        return replace(
            padded,
            _rows=transform(padded._rows, self._window)
            .filter(~F.col(_BORROWED))
            .drop(_BORROWED),
        )
