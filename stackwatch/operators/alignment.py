"""Pivot sensor readings from long to wide format and forward-fill each sensor's last known value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.measurements import derived_measurements, sum_non_null
from stackwatch.functions.rules import (
    SafetyLimits,
    fault_signatures,
    matching_condition_names,
)
from stackwatch.functions.times import seconds_between
from stackwatch.operators.joins import asof_join, interval_join, lookup_join
from stackwatch.operators.messages import POINT_KEY
from stackwatch.operators.relational import keep_last, union_all
from stackwatch.operators.series import RunningAggregate, Series, last_non_null
from stackwatch.operators.trips import violation_time
from stackwatch.schemas import (
    ARRIVAL_ORDER,
    CELLS,
    LIVE_SENSORS,
    NO_FAULT,
    UNIT_KEY,
    UNIT_SENSORS,
    WHOLE_PLANT,
)
from stackwatch.sources.scratch import materialize


def last_per_sensor(sensors: Sequence[str]) -> list[Column]:
    """Return aggregates that pivot a group of readings into one column per sensor, keeping the last value to arrive."""
    arrival_order = f"struct({', '.join(ARRIVAL_ORDER)})"
    return [
        F.expr(
            f"max_by(value, if(sensor = '{name}', {arrival_order}, NULL)) AS `{name}`"
        )
        for name in sensors
    ]


def align_readings(readings: DataFrame) -> DataFrame:
    """Return one row per unit and event time, with all twelve unit sensors forward-filled and the cell voltages summed.

    Values are ordered by event time, however late they arrive. Duplicates for the same event time are resolved
    by keeping the latest arrival.
    """
    aligned = Series.of(
        pivot_unit_readings(readings), UNIT_KEY, ["event_time"]
    ).running(**forward_fill_aggregates(UNIT_SENSORS))
    return aligned.rows.withColumn("stack_voltage", sum_non_null(CELLS))


def match_signatures(
    readings: DataFrame, signatures: Mapping[str, Column] | None = None
) -> DataFrame:
    """Return one row per unit, event time and fault signature matched by the forward-filled sensor values."""
    series = Series.of(
        _pivot_readings(readings, LIVE_SENSORS), UNIT_KEY, ["event_time"]
    )
    matches = F.explode(matching_condition_names(signatures or fault_signatures()))
    return series.running(**forward_fill_aggregates(LIVE_SENSORS)).rows.select(
        *UNIT_KEY, "event_time", matches.alias("fault")
    )


def _pivot_readings(readings: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Pivot readings to one row per unit and event time, without forward-filling."""
    return materialize(
        readings.groupBy(*UNIT_KEY, "event_time").agg(*last_per_sensor(sensors))
    )


def pivot_unit_readings(readings: DataFrame) -> DataFrame:
    """Filter to unit sensors and pivot to one row per unit and event time, without forward-filling."""
    return _pivot_readings(
        readings.filter(F.col("sensor").isin(*UNIT_SENSORS)), UNIT_SENSORS
    )


def forward_fill_aggregates(columns: Sequence[str]) -> dict[str, RunningAggregate]:
    """Return running aggregates that forward-fill each column with its last non-null value."""
    return {name: last_non_null(F.col(name)) for name in columns}


def attach_irradiance(readings: DataFrame, units: DataFrame) -> DataFrame:
    """As-of join each registered unit's stack current readings to the irradiance from its assigned plant sensor."""
    is_current = F.col("sensor") == "stack_current"
    is_plant = F.col("el") == WHOLE_PLANT
    filtered = readings.filter(is_current | is_plant).select(
        *POINT_KEY, "value", *ARRIVAL_ORDER
    )
    deduplicated = materialize(
        keep_last(filtered, POINT_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)
    )
    currents = deduplicated.filter(is_current).select(
        *UNIT_KEY, "event_time", F.col("value").alias("stack_current")
    )
    irradiance = deduplicated.filter(is_plant).select(
        "plant",
        F.col("sensor").alias("irradiance_sensor"),
        "event_time",
        F.col("value").alias("irradiance"),
        F.col("event_time").alias("irradiance_time"),
    )
    unit_currents = lookup_join(currents, units, UNIT_KEY, spread_by=["event_time"])
    return asof_join(
        unit_currents, irradiance, ["plant", "irradiance_sensor"], "event_time"
    ).select(
        "el",
        "event_time",
        "plant",
        "stack_current",
        "irradiance_sensor",
        "irradiance",
        "irradiance_time",
    )


def last_known_inputs(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Return aligned rows for registered units, with the latest ``irradiance`` from each unit's assigned sensor."""
    aligned = Series.of(
        pivot_unit_readings(readings), UNIT_KEY, ["event_time"]
    ).running(**forward_fill_aggregates(UNIT_SENSORS))
    return with_irradiance(materialize(aligned.join(units).rows), readings)


def with_irradiance(unit_rows: DataFrame, readings: DataFrame) -> DataFrame:
    """Add the latest non-null ``irradiance`` as of each row's event time, joining on plant and ``irradiance_sensor``."""
    irradiance = readings.filter(
        (F.col("el") == WHOLE_PLANT) & F.col("value").isNotNull()
    ).select(
        "plant",
        F.col("sensor").alias("irradiance_sensor"),
        "event_time",
        *ARRIVAL_ORDER,
        F.col("value").alias("irradiance"),
    )
    return asof_join(
        unit_rows,
        irradiance,
        ["plant", "irradiance_sensor"],
        "event_time",
        tiebreak=ARRIVAL_ORDER,
    )


def live_measurements(readings: DataFrame, units: DataFrame) -> DataFrame:
    """Return the 17 measurements per registered unit and event time. A sensor is null until its first reading."""
    rows = last_known_inputs(readings, units).withColumn(
        "stack_voltage", sum_non_null(CELLS)
    )
    return rows.withColumns(derived_measurements())


def label_readings(
    readings: DataFrame, intervals: DataFrame, units: DataFrame
) -> DataFrame:
    """Label the aligned rows of registered units with the latest active commanded fault and the active fault count.

    This needs only one sort: a unit's registry row has a null event time, so it sorts first and is forward-filled
    like a sensor value.
    """
    rows = union_all(
        [
            pivot_unit_readings(readings),
            units.select(*UNIT_KEY, F.lit(True).alias("is_registered")),
        ]
    )
    interval_columns = {"start": "start_at", "end": "end_at", "identity": "command_id"}
    fill_aggregates = forward_fill_aggregates([*UNIT_SENSORS, "is_registered"])
    joined = interval_join(
        rows,
        materialize(intervals),
        UNIT_KEY,
        "event_time",
        **interval_columns,
        running=fill_aggregates,
    )
    return joined.filter(
        F.col("is_registered") & F.col("event_time").isNotNull()
    ).select(
        "el",
        "event_time",
        "plant",
        *UNIT_SENSORS,
        sum_non_null(CELLS).alias("stack_voltage"),
        F.coalesce("cover.fault", F.lit(NO_FAULT)).alias("fault_type"),
        F.coalesce("cover.severity", F.lit(0.0)).alias("fault_severity"),
        F.col("cover").isNotNull().cast("int").alias("fault_active"),
        F.col("n_covering").cast("int").alias("n_active"),
    )


def reconcile_trips(
    aligned: DataFrame, status_log: DataFrame, limits: SafetyLimits = SafetyLimits()
) -> DataFrame:
    """Reconcile each unit's first measured safety limit violation with its first reported trip."""
    violated_at = violation_time(limits, "event_time")
    tripped_at = F.when(F.col("is_tripped"), F.col("event_time"))
    measured = aligned.groupBy(*UNIT_KEY).agg(
        F.min(violated_at).alias("violation_at"),
        F.min_by(limits.violation(), violated_at).alias("violation"),
    )
    reported = status_log.groupBy(*UNIT_KEY).agg(
        F.min(tripped_at).alias("reported_at"),
        F.min_by("reason", tripped_at).alias("reported_reason"),
    )
    has_violation = F.col("violation_at").isNotNull()
    has_trip = F.col("reported_at").isNotNull()
    outcome = (
        F.when(has_violation & has_trip, "confirmed")
        .when(has_violation, "unreported")
        .when(has_trip, "unexplained")
        .otherwise("healthy")
    )
    return measured.join(reported, list(UNIT_KEY), "full").withColumns(
        {
            "delay_seconds": seconds_between("violation_at", "reported_at"),
            "outcome": outcome,
        }
    )
