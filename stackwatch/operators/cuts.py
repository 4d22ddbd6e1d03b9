"""Choose range boundaries that split long series into balanced slices, regardless of key or time skew."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

MAX_ROWS_SETTING = "spark.stackwatch.series.maxRows"

# Up to this length, processing a series in one task is faster than computing slice boundaries.
_MAX_UNSPLIT_ROWS = 30_000
_MIN_SLICE_ROWS = 1_000
# Hash partitioning only balances the load if each partition holds several slices or series. An unsplit
# series may fill 1/_PIECES of an average partition, and the target slice size is 1/_PIECES of that.
_PIECES = 4
# These bound the sample size, the collected boundaries and any per-slice summary, regardless of table size.
_MAX_SLICES = 20_000
_SAMPLES_PER_SLICE = 64

_LOSSLESS_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


class SliceSizing(NamedTuple):
    """The maximum row count of an unsplit series, and the target slice size for longer series."""

    whole_rows: int
    slice_rows: int

    @classmethod
    def for_table(cls, spark: SparkSession, n_rows: int) -> SliceSizing:
        min_slice_rows = max(n_rows // _MAX_SLICES, 1)
        if configured_max := int(spark.conf.get(MAX_ROWS_SETTING, "0")):
            return cls(configured_max, max(configured_max // _PIECES, min_slice_rows))
        n_partitions = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        target_rows = n_rows // (n_partitions * _PIECES)
        return cls(
            max(target_rows, _MAX_UNSPLIT_ROWS),
            max(target_rows // _PIECES, _MIN_SLICE_ROWS, min_slice_rows),
        )


@dataclass(frozen=True)
class SliceBoundaries:
    """Sorted slice boundaries: boundary n is the first row of slice n + 1.

    ``name_type`` is the type of the series key, a struct of the key columns. ``point_type`` is the type of
    the sort key, a struct of the key and ordering columns. ``points`` stores the boundary sort keys as JSON,
    which Spark constant-folds into an array of any type during planning.
    ``has_hot_point`` is true if the rows that share a single sort key would fill a slice.
    """

    points: list[str]
    name_type: DataType
    point_type: DataType
    has_hot_point: bool = False

    @classmethod
    def none(
        cls, df: DataFrame, series_key: Column, sort_key: Column
    ) -> SliceBoundaries:
        return cls(
            [], *(field.dataType for field in df.select(series_key, sort_key).schema)
        )

    @classmethod
    def choose(
        cls,
        df: DataFrame,
        series_key: Column,
        sort_key: Column,
        slice_rows: int,
        min_rows: int,
    ) -> SliceBoundaries:
        """Use every n-th distinct sampled sort key as a boundary, with at least ``min_rows`` in the preceding slice.

        A series estimated to fill at most two slices is not split, or sampling error would split short series too.
        """
        stride = max(min(_SAMPLES_PER_SLICE, slice_rows), min_rows, 2)
        fraction = min(1.0, stride / slice_rows)
        sample = df.select(series_key.alias("name"), sort_key.alias("point")).sample(
            fraction, seed=0
        )
        position = F.row_number().over(Window.partitionBy("name").orderBy("point")) - 1
        is_long = (
            F.sum("count").over(Window.partitionBy("name")) > 2 * fraction * slice_rows
        )
        boundary = F.when(
            F.col("is_long") & (F.col("place") > 0) & (F.col("place") % stride == 0),
            F.col("point"),
        )
        boundaries_json = F.transform(
            F.sort_array(F.collect_list(boundary)),
            lambda point: F.to_json(point, _LOSSLESS_TIMESTAMP_OPTIONS),
        )
        ranked = (
            sample.groupBy("name", "point")
            .count()
            .withColumns({"place": position, "is_long": is_long})
        )
        points, max_key_count = ranked.agg(boundaries_json, F.max("count")).collect()[0]
        return replace(
            cls.none(df, series_key, sort_key),
            points=points,
            has_hot_point=(max_key_count or 0) >= stride,
        )

    def with_count(
        self,
        df: DataFrame,
        output_col: str,
        element_type: DataType,
        is_passed: Callable[[Column], Column],
    ) -> DataFrame:
        """Add the number of boundaries that each row has passed, using a codegen-compatible binary search.

        Each step computes one bit of the count and only needs the boundaries that it could compare against.
        """
        df = df.withColumn(output_col, F.lit(0))
        partial_count = F.col(output_col)
        for bit in reversed(range(len(self.points).bit_length())):
            candidates = self._array(
                element_type, self.points[2**bit - 1 :: 2 ** (bit + 1)]
            )
            df = df.withColumn(
                output_col,
                2 * partial_count
                + F.when(is_passed(F.get(candidates, partial_count)), 1).otherwise(0),
            )
        return df

    def name_at(self, index: Column) -> Column:
        return F.get(self._array(self.name_type, self.points), index)

    @staticmethod
    def _array(element_type: DataType, points: list[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(points)}]"),
            ArrayType(element_type),
            _LOSSLESS_TIMESTAMP_OPTIONS,
        )
