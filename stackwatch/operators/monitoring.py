"""Control room monitoring views: latest values, health, observation periods and recent trends.

The live views in ``stackwatch.streaming`` update these results as messages arrive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.functions.measurements import sum_non_null
from stackwatch.functions.rules import (
    OBSERVATION_SECONDS,
    classify_cell_voltage,
    fault_signatures,
    is_current_spike,
    matching_condition_names,
    tank_fill_percent,
    unit_health_flags,
)
from stackwatch.functions.times import period_start
from stackwatch.operators.alignment import last_per_sensor
from stackwatch.operators.features import WINDOW_SIZES
from stackwatch.operators.joins import lookup_join
from stackwatch.operators.messages import POINT_KEY, message_fingerprint
from stackwatch.operators.relational import keep_first, keep_last
from stackwatch.schemas import (
    ARRIVAL_ORDER,
    CELLS,
    LIVE_SENSORS,
    PLANT_SENSORS,
    UNIT_KEY,
    WHOLE_PLANT,
)

SENSOR_KEY = (*UNIT_KEY, "sensor")
PERIOD_KEY = (*SENSOR_KEY, "window_start")
RECENCY_ORDER = ("event_time", *ARRIVAL_ORDER)

_GAUGES = (
    "stack_current",
    "stack_voltage",
    "stack_temperature",
    "h2_flow_rate",
    "o2_flow_rate",
    "water_flow",
    "tank_pressure",
    *PLANT_SENSORS,
)


def last_received_values(
    readings: DataFrame, sensors: Sequence[str] = LIVE_SENSORS
) -> DataFrame:
    """Return each sensor's last received value per unit, or null if it has not reported (batch or streaming)."""
    return (
        readings.filter(F.col("sensor").isin(*sensors))
        .groupBy(*UNIT_KEY)
        .agg(*last_per_sensor(sensors))
    )


def unit_dashboard(last_values: DataFrame, units: DataFrame) -> DataFrame:
    """Build a dashboard row for every registered unit, including those with no readings. Gauges default to 0."""
    plant_values = last_values.filter(F.col("el") == WHOLE_PLANT).select(
        "plant", *PLANT_SENSORS
    )
    unit_values = units.join(last_values.drop(*PLANT_SENSORS), list(UNIT_KEY), "left")
    dashboard = lookup_join(
        unit_values, plant_values, ["plant"], spread_by=["el"], how="left"
    )
    dashboard = dashboard.withColumn("stack_voltage", sum_non_null(CELLS)).fillna(
        0.0, list(_GAUGES)
    )
    flags = [flag.alias(name) for name, flag in unit_health_flags().items()]
    return dashboard.select(
        "el", "plant", *_GAUGES, tank_fill_percent().alias("tank_fill_percent"), *flags
    )


def cell_health(last_values: DataFrame, units: DataFrame) -> DataFrame:
    """Classify each cell voltage of every registered unit. A missing voltage defaults to 0, in the error band."""
    unit_values = units.join(last_values, list(UNIT_KEY), "left")
    voltage = F.coalesce("heard", F.lit(0.0))
    return unit_values.select(
        *UNIT_KEY, F.posexplode(F.array(*CELLS)).alias("index", "heard")
    ).select(
        "el",
        (F.col("index") + 1).alias("cell"),
        "plant",
        voltage.alias("voltage"),
        F.col("heard").isNotNull().alias("seen"),
        classify_cell_voltage(voltage).alias("band"),
    )


def latest_readings(readings: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return each sensor's latest reading by event time, so late-arriving data cannot overwrite a newer value."""
    keys = [*within, *SENSOR_KEY]
    return keep_last(
        readings.select(*keys, "event_time", "value", "sequence_id", *ARRIVAL_ORDER),
        keys,
        RECENCY_ORDER,
    )


def assign_periods(
    readings: DataFrame, period_seconds: float = OBSERVATION_SECONDS
) -> DataFrame:
    """Assign readings to periods and select the columns needed to summarize them.

    Redeliveries have the same ``fingerprint``.
    """
    return readings.select(
        *SENSOR_KEY,
        period_start("event_time", period_seconds).alias("window_start"),
        message_fingerprint().alias("fingerprint"),
        "event_time",
        "value",
        *ARRIVAL_ORDER,
    )


def deduplicate_deliveries(period_readings: DataFrame) -> DataFrame:
    """Deduplicate ``assign_periods`` output by fingerprint, keeping the first delivery."""
    return keep_first(period_readings, ["fingerprint"], ARRIVAL_ORDER)


def period_statistics(deduplicated: DataFrame) -> DataFrame:
    """Compute the count, last value and peak per sensor and period from ``deduplicate_deliveries`` output."""
    return deduplicated.groupBy(*PERIOD_KEY).agg(
        F.count("*").alias("n_readings"),
        F.max_by("value", F.struct(*RECENCY_ORDER)).alias("last_value"),
        F.max("value").alias("peak_value"),
    )


def period_signatures(statistics: DataFrame) -> DataFrame:
    """Return a ``faults`` array of matching fault signatures per unit and period, using only that period's data."""
    peak_current = F.max(
        F.when(F.col("sensor") == "stack_current", F.col("peak_value"))
    )
    last_values = [
        F.expr(f"max(last_value) FILTER (WHERE sensor = '{name}') AS {name}")
        for name in LIVE_SENSORS
    ]
    periods = statistics.groupBy(*UNIT_KEY, "window_start").agg(
        peak_current.alias("peak_current"), *last_values
    )
    signatures = fault_signatures(is_current_spike(F.col("peak_current")))
    return periods.select(
        *UNIT_KEY, "window_start", matching_condition_names(signatures).alias("faults")
    )


def recent_points(readings: DataFrame, size: int = max(WINDOW_SIZES)) -> DataFrame:
    """Collect each sensor's readings at its latest ``size`` event times into a ``points`` array, newest first."""
    points = keep_last(
        readings.select(*POINT_KEY, "value", *ARRIVAL_ORDER), POINT_KEY, ARRIVAL_ORDER
    )
    # Spark pushes the row_number limit below the shuffle, so high-frequency sensors shuffle few rows.
    recency_rank = F.row_number().over(
        Window.partitionBy(*SENSOR_KEY).orderBy(F.desc("event_time"))
    )
    newest_first = F.sort_array(
        F.collect_list(F.struct("event_time", "value", *ARRIVAL_ORDER)), asc=False
    )
    latest_points = points.withColumn("age", recency_rank).filter(F.col("age") <= size)
    return latest_points.groupBy(*SENSOR_KEY).agg(newest_first.alias("points"))


def recent_features(
    recent: DataFrame, sizes: Sequence[int] = WINDOW_SIZES
) -> DataFrame:
    """Compute rolling statistics per sensor and frame size from ``recent_points`` output, as of the latest point."""

    def build_frame(size: int) -> Column:
        return F.struct(
            F.lit(size).alias("frame_size"),
            F.slice("points.value", 1, size).alias("values"),
        )

    frames = recent.select(
        *SENSOR_KEY,
        F.get("points.event_time", 0).alias("last_event_time"),
        F.inline(F.array(*map(build_frame, sizes))),
    )
    return (
        frames.select("*", F.posexplode("values").alias("age", "value"))
        .groupBy(*SENSOR_KEY, "frame_size")
        .agg(
            F.count("*").cast("int").alias("n_points"),
            F.max("last_event_time").alias("last_event_time"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.regr_slope("value", -F.col("age")).alias("slope"),
        )
    )
