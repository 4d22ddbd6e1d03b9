"""Track silences: intervals in which a unit sent no messages.

A unit starts with one unbounded silence, and each activity timestamp splits the silence that contains it.
Silences can therefore be updated incrementally from new messages, in any order, without rereading old ones.
A silence is keyed by its end time, so those that ended before the new activity can be skipped on read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.rules import OBSERVATION_SECONDS, null_to_false
from stackwatch.functions.times import MICROS_PER_SECOND, period_start
from stackwatch.operators.messages import MAX_UNIX_SECONDS
from stackwatch.operators.relational import union_all
from stackwatch.operators.series import Series, last_non_null
from stackwatch.schemas import UNIT_KEY, WHOLE_PLANT

SILENCE_KEY = (*UNIT_KEY, "until")

# Times are Unix microseconds. These out-of-range sentinels start a unit's first silence and end its ongoing one.
OPEN_END_MICROS = int(2 * MAX_UNIX_SECONDS) * MICROS_PER_SECOND
_OPEN_START_MICROS = -OPEN_END_MICROS


def get_activity_bounds(
    valid_messages: DataFrame, period_seconds: float = OBSERVATION_SECONDS
) -> DataFrame:
    """Return each unit's first and last event time per period. Any gap between the two is too short to be a silence."""
    event_micros = F.unix_micros("event_time")
    return (
        valid_messages.filter(F.col("el") != WHOLE_PLANT)
        .groupBy(*UNIT_KEY, period_start("event_time", period_seconds))
        .agg(F.array(F.min(event_micros), F.max(event_micros)).alias("ends"))
        .select(*UNIT_KEY, F.explode(F.array_distinct("ends")).alias("at"))
    )


def compute_silence_upserts(
    activity: DataFrame,
    existing: DataFrame | None = None,
    threshold_seconds: float = OBSERVATION_SECONDS,
) -> DataFrame:
    """Return the rows to upsert into the ``existing`` silences, by ``SILENCE_KEY``, given new activity timestamps.

    A row spans ``since`` to ``until`` (``OPEN_END_MICROS`` if ongoing). ``is_silent`` is false for an existing silence
    that the new activity has filled. Silences that ended before all new activity may be omitted from ``existing``.
    """

    def build_boundary(time_col: str, is_start: bool) -> Column:
        return F.struct(F.col(time_col).alias("at"), F.lit(is_start).alias("opens"))

    boundaries = _find_overlapping_silences(activity, existing).select(
        *UNIT_KEY,
        F.inline(
            F.array(build_boundary("since", True), build_boundary("until", False))
        ),
    )
    events = union_all([activity, boundaries])
    timeline = events.groupBy(*UNIT_KEY, "at").agg(
        F.max("opens").alias("opens"), F.max(~F.col("opens")).alias("closes")
    )
    series = Series.of(timeline, UNIT_KEY, ["at"], sized_like=events)
    gaps = (
        series.running(was_silent=last_non_null(F.col("opens")))
        .following(until="at", is_known="closes")
        .rows
    )
    is_silent = null_to_false(
        F.col("was_silent")
        & (F.col("until") - F.col("at") > int(threshold_seconds * MICROS_PER_SECOND))
    )
    upserts = gaps.filter(is_silent | F.col("is_known"))
    return upserts.select(
        *UNIT_KEY, F.col("at").alias("since"), "until", is_silent.alias("is_silent")
    )


def _find_overlapping_silences(
    activity: DataFrame, existing: DataFrame | None
) -> DataFrame:
    """Return the silences that overlap the time range of each unit's new activity, or an unbounded one for a new unit."""
    activity_ranges = activity.groupBy(*UNIT_KEY).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    unbounded = activity_ranges.select(
        *UNIT_KEY,
        F.lit(_OPEN_START_MICROS).alias("since"),
        F.lit(OPEN_END_MICROS).alias("until"),
    )
    if existing is None:
        return unbounded
    overlapping = (
        existing.filter("is_silent")
        .join(activity_ranges, list(UNIT_KEY))
        .filter("until > first AND since < last")
    )
    new_unit_silences = unbounded.join(
        existing.filter(F.col("until") == OPEN_END_MICROS), list(UNIT_KEY), "left_anti"
    )
    return new_unit_silences.unionByName(overlapping.select(*new_unit_silences.columns))


def dropouts(
    silences: DataFrame, threshold_seconds: float = OBSERVATION_SECONDS
) -> DataFrame:
    """Return silences longer than the threshold. Ongoing ones are measured up to the latest event from any unit."""
    since = F.col("since")
    until = F.nullif(F.col("until"), F.lit(OPEN_END_MICROS))
    latest_event_micros = (
        silences.filter(F.col("until") == OPEN_END_MICROS).agg(F.max(since)).scalar()
    )
    candidates = silences.filter(F.col("is_silent") & (since != _OPEN_START_MICROS))
    return candidates.filter(
        F.coalesce(until, latest_event_micros) - since
        > int(threshold_seconds * MICROS_PER_SECOND)
    ).select(
        *UNIT_KEY,
        F.timestamp_micros(since).alias("silent_from"),
        F.timestamp_micros(until).alias("silent_until"),
        ((until - since) / float(MICROS_PER_SECOND)).alias("silent_seconds"),
    )
