"""Standardize model features using the mean and standard deviation of the training data only."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stackwatch.operators.relational import melt, require_columns
from stackwatch.sources.versions import VersionedFolder

# Each additional subset can double the number of aggregation groups per task.
MAX_SUBSETS = 6


def column_statistics(
    df: DataFrame, columns: Sequence[str], **statistics: Column
) -> dict[str, Row]:
    """Compute the given aggregates of ``value`` for each numeric column, in a single pass over the unpivoted data."""
    summary = (
        melt(df, columns)
        .groupBy("position")
        .agg(*[value.alias(name) for name, value in statistics.items()])
    )
    return {columns[row["position"]]: row for row in summary.collect()}


@dataclass(frozen=True)
class Scaling:
    """Per-feature mean and scale for standardization. Both are ``None`` for a feature with no training values."""

    features: list[str]
    means: list[float | None]
    scales: list[float | None]

    @classmethod
    def fit(cls, train_df: DataFrame, features: Sequence[str]) -> Scaling:
        """Fit the mean and population standard deviation of the non-null values. Constant features get scale 1.

        Per-partition moments are merged in a fixed order, so results are exactly reproducible for the same partitions.
        """
        return cls.fit_each(train_df, features, [F.lit(True)])[0]

    @classmethod
    def fit_each(
        cls, df: DataFrame, features: Sequence[str], subsets: Sequence[Column]
    ) -> list[Scaling]:
        """Fit one scaling per subset condition in a single pass. Supports up to ``MAX_SUBSETS``, which may overlap."""
        require_columns(df, features)
        if len(subsets) > MAX_SUBSETS:
            raise ValueError(
                f"one pass serves up to {MAX_SUBSETS} subsets, not {len(subsets)}"
            )
        # The group ID holds the partition ID in its high bits and a subset membership bitmask in its low bits.
        membership_bits = [
            F.when(subset, 2**index).otherwise(0)
            for index, subset in enumerate(subsets)
        ]
        group_id = sum(
            membership_bits, F.spark_partition_id().cast("long") * 2 ** len(subsets)
        )
        values = melt(df, features, group_id.alias("part")).filter("value IS NOT NULL")
        moments = F.struct(
            F.count("*").alias("n"),
            F.avg("value").alias("mean"),
            F.var_pop("value").alias("variance"),
        )
        partials = values.groupBy("position", "part").agg(
            moments.alias("moments"),
            F.min("value").alias("least"),
            F.max("value").alias("most"),
        )
        partials = partials.withColumn(
            "subset", F.explode(F.lit(list(range(len(subsets)))))
        )
        combined = (
            partials.filter("getbit(part, subset) = 1")
            .groupBy("subset", "position")
            .agg(
                F.sort_array(F.collect_list("moments")).alias("parts"),
                F.sum("moments.n").alias("n"),
                F.when(F.min("least") == F.max("most"), F.min("least")).alias(
                    "constant"
                ),
            )
        )

        def weighted_mean(get_value: Callable[[Column], Column]) -> Column:
            return F.aggregate(
                "parts", F.lit(0.0), lambda acc, part: acc + part["n"] * get_value(part)
            ) / F.col("n")

        with_mean = combined.withColumn(
            "mean", F.coalesce("constant", weighted_mean(lambda part: part["mean"]))
        )
        stddev = F.sqrt(
            weighted_mean(
                lambda part: part["variance"] + (part["mean"] - F.col("mean")) ** 2
            )
        )
        scale = F.when(F.isnull("constant"), stddev).otherwise(1.0)
        fitted = [
            cls(list(features), [None] * len(features), [None] * len(features))
            for _ in subsets
        ]
        for subset, position, *mean_and_scale in with_mean.select(
            "subset", "position", "mean", scale
        ).collect():
            fitted[subset].means[position], fitted[subset].scales[position] = (
                mean_and_scale
            )
        return fitted

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with their standardized values, preserving nulls."""
        require_columns(df, self.features)
        return df.withColumns(
            dict(zip(self.features, map(F.expr, self._formulas()), strict=True))
        )

    def filled_array(self) -> Column:
        """Return the standardized features as an array, imputing nulls with the training mean (0 after scaling)."""
        return F.expr(f"array({', '.join(self.filled_formulas())})")

    def filled_formulas(self) -> list[str]:
        """Return the SQL expression for each element of ``filled_array``."""
        return [f"coalesce({formula}, 0D)" for formula in self._formulas()]

    def save(self, spark: SparkSession, folder: str) -> None:
        VersionedFolder(spark, folder).replace(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Scaling:
        store = VersionedFolder(spark, folder)
        return cls(**store.description(store.require("scaling")[-1]))

    def _formulas(self) -> list[str]:
        return [
            (
                "double(NULL)"
                if mean is None
                else f"try_divide(`{name}` - double('{mean!r}'), double('{scale!r}'))"
            )
            for name, mean, scale in zip(
                self.features, self.means, self.scales, strict=True
            )
        ]
