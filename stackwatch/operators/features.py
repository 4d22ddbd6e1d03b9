"""Feature engineering for recorded runs. No feature uses data from later rows or from other runs."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from stackwatch.functions.measurements import cell_voltage_spread, power
from stackwatch.functions.physics import REVERSIBLE_CELL_VOLTAGE
from stackwatch.operators.relational import row_key, run_column
from stackwatch.operators.rolling import STATISTICS, add_rolling, rolling_columns
from stackwatch.operators.series import Series
from stackwatch.schemas import (
    CELL_COUNT,
    CELLS,
    LABEL_COLUMNS,
    MEASUREMENTS,
    RUN_COLUMNS,
    SENSORS,
)

# Window sizes and lags are in rows. The day cycle is the length of an accelerated day on a test rig.
WINDOW_SIZES = (10, 30, 60)
LAGS = (1, 5, 10)
EFFICIENCY_WINDOW = 30
DAY_CYCLE_SECONDS = 600.0


@dataclass(frozen=True)
class FeatureSet:
    """Configuration of the rolling and lag features. The default gives 289 inputs, including the 17 measurements."""

    sensors: Sequence[str] = SENSORS
    frame_sizes: Sequence[int] = WINDOW_SIZES
    statistics: Sequence[str] = STATISTICS
    lags: Sequence[int] = LAGS

    def engineered(self) -> list[str]:
        """Return the names of the columns that ``engineer_features`` adds, in order."""
        rolling_cols = rolling_columns(self.sensors, self.frame_sizes, self.statistics)
        return [
            *rolling_cols,
            *_balance_names(CELLS),
            *_indicator_columns(),
            *self.lag_columns(),
        ]

    def extend_schema(self, schema: str) -> str:
        """Append the engineered feature columns to a dataset's DDL schema."""
        return ", ".join([schema, *(f"{name} double" for name in self.engineered())])

    def add_rolling(self, df: DataFrame, window: WindowSpec) -> DataFrame:
        return add_rolling(df, window, self.sensors, self.frame_sizes, self.statistics)

    def lag_columns(self) -> dict[str, tuple[str, int]]:
        return {
            f"{sensor}_lag_{lag}": (sensor, lag)
            for sensor in self.sensors
            for lag in self.lags
        }

    def lagged(self, window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lag(sensor, lag).over(window)
            for name, (sensor, lag) in self.lag_columns().items()
        }


def feature_names(df: DataFrame) -> list[str]:
    """Return the names of the model inputs: every column that is neither a key nor a label."""
    return [
        name
        for name in df.columns
        if name not in (*RUN_COLUMNS, "run_time", *LABEL_COLUMNS)
    ]


def rolling_features(runs: DataFrame, spec: FeatureSet = FeatureSet()) -> DataFrame:
    """Compute rolling sensor statistics for each distinct row. Trailing windows are sized in rows, not seconds."""
    series = _build_run_series(runs, spec.sensors, reach=max(spec.frame_sizes))
    return series.look_back(spec.add_rolling).rows.drop(*spec.sensors)


def lag_features(runs: DataFrame, spec: FeatureSet = FeatureSet()) -> DataFrame:
    """Compute lagged sensor values over the distinct rows. Nulls are neither skipped nor filled."""
    series = _build_run_series(runs, spec.sensors, reach=max(spec.lags))
    return series.look_back(
        lambda df, window: df.withColumns(spec.lagged(window))
    ).rows.drop(*spec.sensors)


def cell_balance_features(runs: DataFrame, cells: Sequence[str] = CELLS) -> DataFrame:
    """Compute cell voltage imbalance statistics for each distinct row."""
    keys = row_key(runs)
    return _add_cell_balance(runs.select(*keys, *cells).distinct(), cells).select(
        *keys, *_balance_names(cells)
    )


def temporal_and_domain_features(runs: DataFrame) -> DataFrame:
    """Compute time encodings, gradients, and efficiency and gas-balance indicators for each distinct row."""
    series = _build_run_series(runs, MEASUREMENTS[CELL_COUNT:], reach=EFFICIENCY_WINDOW)
    with_trends = series.look_back(
        lambda df, window: df.withColumns(_trend_columns(window)), start="_start"
    ).rows
    return with_trends.select(
        *row_key(runs),
        *[value.alias(name) for name, value in _indicator_columns().items()],
    )


def engineer_features(runs: DataFrame, spec: FeatureSet = FeatureSet()) -> DataFrame:
    """Build the feature table: deduplicate ``runs`` and add all the features above with a single sort.

    Each run's first ``max(spec.frame_sizes)`` rows are dropped as warm-up, so every remaining window is full.
    """
    warm_up_rows = max(spec.frame_sizes)

    def add_features(df: DataFrame, window: WindowSpec) -> DataFrame:
        is_past_warm_up = F.row_number().over(window) > warm_up_rows
        df = df.withColumns(
            {
                **spec.lagged(window),
                **_trend_columns(window),
                "_is_warm": is_past_warm_up,
            }
        )
        return spec.add_rolling(
            _add_cell_balance(df.withColumns(_indicator_columns()), CELLS), window
        )

    keys = row_key(runs)
    passthrough_cols = [name for name in runs.columns if name not in keys]
    series = _build_run_series(
        runs, passthrough_cols, reach=max(warm_up_rows, *spec.lags, EFFICIENCY_WINDOW)
    )
    features = series.look_back(add_features, start="_start").rows
    return features.filter("_is_warm").selectExpr(
        *[f"`{name}`" for name in (*keys, *passthrough_cols, *spec.engineered())]
    )


def _build_run_series(runs: DataFrame, columns: Sequence[str], reach: int) -> Series:
    run_col = run_column(runs)
    return Series.of(
        runs.select(run_col, "run_time", *columns),
        [run_col],
        ["run_time"],
        drop_copies=True,
        reach=reach,
    )


def _trend_columns(window: WindowSpec) -> dict[str, Column]:
    rolling_mean_efficiency = F.avg("efficiency").over(
        window.rowsBetween(1 - EFFICIENCY_WINDOW, 0)
    )
    return {
        "efficiency_deviation": F.col("efficiency") - rolling_mean_efficiency,
        "temp_gradient": F.col("stack_temperature")
        - F.lag("stack_temperature").over(window),
        "pressure_gradient": F.col("tank_pressure")
        - F.lag("tank_pressure").over(window),
    }


def _indicator_columns() -> dict[str, Column]:
    """Return the temporal and domain features in order. Requires the trend columns and the run's ``_start``."""
    phase = 2 * math.pi * F.col("run_time") / DAY_CYCLE_SECONDS
    return {
        "time_since_start": F.col("run_time") - F.col("_start"),
        "time_sin": F.sin(phase),
        "time_cos": F.cos(phase),
        "efficiency_deviation": F.col("efficiency_deviation"),
        "h2_o2_ratio_deviation": F.abs(F.col("h2_o2_ratio") - 2),
        "current_density": F.col("stack_current") / CELL_COUNT,
        "voltage_efficiency": F.try_divide(
            F.lit(REVERSIBLE_CELL_VOLTAGE * CELL_COUNT), "stack_voltage"
        ),
        "temp_gradient": F.col("temp_gradient"),
        "pressure_gradient": F.col("pressure_gradient"),
        "flow_imbalance": F.abs(F.col("h2_flow_rate") - 2 * F.col("o2_flow_rate")),
        "power_factor": F.try_divide("power", power() + 1e-6),
    }


def _deviation_names(cells: Sequence[str]) -> list[str]:
    return [f"cell_{number}_deviation" for number in range(1, len(cells) + 1)]


def _balance_names(cells: Sequence[str]) -> list[str]:
    return [
        *(f"cell_voltage_{name}" for name in ("spread", "std", "skew", "kurt")),
        *_deviation_names(cells),
    ]


def _add_cell_balance(df: DataFrame, cells: Sequence[str]) -> DataFrame:
    """Add cell voltage imbalance statistics.

    Spread, standard deviation and deviations use the non-null cells; skew and kurtosis are null if any cell is null.
    """

    def sum_terms(template: str, columns: Sequence[str]) -> Column:
        return F.expr(" + ".join(template.format(f"`{name}`") for name in columns))

    # Subtract the minimum voltage first so that equal cells have a deviation of exactly 0.
    deviation_cols = _deviation_names(cells)
    df = (
        df.withColumns(
            {"_low": F.least(*cells), "_known": sum_terms("int({} IS NOT NULL)", cells)}
        )
        .withColumn(
            "_mean", F.try_divide(sum_terms("coalesce({} - _low, 0)", cells), "_known")
        )
        .withColumns(
            {
                name: F.expr(f"`{cell}` - _low - _mean")
                for name, cell in zip(deviation_cols, cells, strict=True)
            }
        )
    )
    sum_of_squares = sum_terms("coalesce({0} * {0}, 0)", deviation_cols)
    m2 = sum_of_squares / len(cells)
    m3 = sum_terms("{0} * {0} * {0}", deviation_cols) / len(cells)
    m4 = sum_terms("{0} * {0} * {0} * {0}", deviation_cols) / len(cells)
    distribution_stats = {
        "cell_voltage_spread": cell_voltage_spread(cells),
        "cell_voltage_std": F.when(
            F.col("_known") > 1,
            F.sqrt(F.try_divide(sum_of_squares, F.col("_known") - 1)),
        ),
        "cell_voltage_skew": F.try_divide(m3, m2 * F.sqrt(m2)),
        "cell_voltage_kurt": F.try_divide(m4, m2 * m2) - 3,
    }
    return df.withColumns(distribution_stats).drop("_low", "_known", "_mean")
