"""Convert logged plant messages into run-to-failure data: each operating session that ended in a trip is a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.measurements import derived_measurements, sum_non_null
from stackwatch.functions.rules import TRIPPED, null_to_false
from stackwatch.functions.times import MICROS_PER_SECOND, seconds_between
from stackwatch.functions.topics import is_status_topic
from stackwatch.operators.alignment import (
    forward_fill_aggregates,
    pivot_unit_readings,
    with_irradiance,
)
from stackwatch.operators.joins import interval_join, lookup_join
from stackwatch.operators.messages import POINT_KEY, STATUS_KEY, valid_messages
from stackwatch.operators.relational import keep_last, union_all
from stackwatch.operators.series import Series, row_count
from stackwatch.schemas import (
    ARRIVAL_ORDER,
    CELLS,
    MEASUREMENTS,
    NO_FAULT,
    UNIT_KEY,
    UNIT_SENSORS,
)
from stackwatch.sources.scratch import materialize

MAX_GAP_SECONDS = 60.0

# Runs are split into chunks of this many seconds and distributed across tasks before exploding to one row per second.
_PART_SECONDS = 3600


def split_readings_and_statuses(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode messages once and return all readings and the last-arriving trip status per unit and event time."""
    is_tripped = F.when(
        is_status_topic(F.col("topic")), F.col("status") == TRIPPED
    ).alias("is_tripped")
    valid = materialize(
        valid_messages(messages).select(*POINT_KEY, "value", is_tripped, *ARRIVAL_ORDER)
    )
    statuses = valid.filter("is_tripped IS NOT NULL").select(
        *STATUS_KEY, "is_tripped", *ARRIVAL_ORDER
    )
    return valid.filter("is_tripped IS NULL"), keep_last(
        statuses, STATUS_KEY, ARRIVAL_ORDER
    ).drop(*ARRIVAL_ORDER)


def sessionize_statuses(
    statuses: DataFrame, units: DataFrame, max_gap_seconds: float = MAX_GAP_SECONDS
) -> DataFrame:
    """Return each registered unit's operating sessions, split on trips and on gaps over ``max_gap_seconds``.

    A session begins at ``start``. ``trip_at`` is the time of the trip that ended it, or null if it ended in a gap
    or is still open.
    """
    is_tripped = F.col("is_tripped")
    time = F.col("event_time")
    lagged = Series.of(materialize(statuses), UNIT_KEY, ["event_time"]).previous(
        running_at=F.when(~is_tripped, time)
    )
    continues_session = null_to_false(
        seconds_between("running_at", time) <= max_gap_seconds
    )
    # Keep only session boundaries: untripped rows that start a session and tripped rows that end one.
    boundaries = materialize(
        lagged.join(units).rows.filter(is_tripped == continues_session)
    )
    with_trip = (
        Series.of(boundaries, UNIT_KEY, ["event_time"])
        .following(trip_at=F.when(is_tripped, time))
        .rows
    )
    return materialize(
        with_trip.filter(~is_tripped).select(
            *UNIT_KEY, "irradiance_sensor", time.alias("start"), "trip_at"
        )
    )


def count_session_outcomes(sessions: DataFrame) -> DataFrame:
    """Return a single row counting the sessions kept as runs and the sessions discarded."""
    is_run = F.isnotnull("trip_at")
    return sessions.agg(
        F.count_if(is_run).alias("kept_runs"),
        F.count_if(~is_run).alias("discarded_stretches"),
    )


def labelled_runs(sessions: DataFrame, intervals: DataFrame) -> DataFrame:
    """Number the tripped sessions by start time and label each with the latest commanded fault active at the trip."""
    runs = sessions.filter("trip_at IS NOT NULL")
    numbered = materialize(
        Series.of(runs, [], ["start", "el"]).running(run_id=row_count()).rows
    )
    interval_columns = {"start": "start_at", "end": "end_at", "identity": "command_id"}
    joined = interval_join(
        numbered, materialize(intervals), UNIT_KEY, "trip_at", **interval_columns
    )
    fault = F.coalesce("cover.fault", F.lit(NO_FAULT))
    severity = F.coalesce("cover.severity", F.lit(0.0))
    return materialize(
        joined.select(
            *numbered.columns,
            fault.alias("fault_type"),
            severity.alias("fault_severity"),
        )
    )


def build_run_rows(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Expand ``labelled_runs`` output to one row per second before the trip, forward-filling every sensor."""
    last_trips = materialize(
        runs.groupBy(*UNIT_KEY).agg(F.max("trip_at").alias("last_trip"))
    )
    pre_trip = lookup_join(
        readings, last_trips, UNIT_KEY, spread_by=["event_time"]
    ).filter("event_time < last_trip")
    # Readings have a null run_id, so they sort before the run row with the same timestamp.
    series = Series.of(
        union_all([pivot_unit_readings(pre_trip), _explode_seconds(runs)]),
        UNIT_KEY,
        ["event_time", "run_id"],
    )
    filled = materialize(
        series.running(**forward_fill_aggregates(UNIT_SENSORS)).rows.filter(
            "run_id IS NOT NULL"
        )
    )
    enriched = with_irradiance(filled, readings).withColumn(
        "stack_voltage", sum_non_null(CELLS)
    )
    return enriched.withColumns(derived_measurements()).select(
        *("run_id", "run_time", *UNIT_KEY, "event_time", *MEASUREMENTS),
        *(F.lit(False).alias("is_tripped"), "fault_type", "fault_severity"),
        seconds_between("event_time", "trip_at").alias("time_to_failure"),
    )


def _explode_seconds(runs: DataFrame) -> DataFrame:
    start = F.unix_micros("start")
    chunk_start = F.col("first")
    offset = F.col("second")
    max_offset = F.expr(
        f"(unix_micros(trip_at) - unix_micros(start) - 1) div {MICROS_PER_SECOND}"
    )
    chunks = runs.withColumn(
        "first", F.explode(F.sequence(F.lit(0), max_offset, F.lit(_PART_SECONDS)))
    )
    chunks = chunks.repartition(
        int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "run_id",
        "first",
    )
    seconds = chunks.withColumn(
        "second",
        F.explode(
            F.sequence(
                chunk_start, F.least(chunk_start + _PART_SECONDS - 1, max_offset)
            )
        ),
    )
    times = {
        "run_time": offset.cast("double"),
        "event_time": F.timestamp_micros(start + offset * MICROS_PER_SECOND),
    }
    return materialize(seconds.withColumns(times).drop("start", "first", "second"))
