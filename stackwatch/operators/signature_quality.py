"""Evaluate fault signatures using the commanded faults as ground truth."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.rules import fault_signatures, null_to_false
from stackwatch.functions.times import seconds_between
from stackwatch.operators.alignment import forward_fill_aggregates, pivot_unit_readings
from stackwatch.operators.metrics import f1_score, divide_or_zero
from stackwatch.operators.relational import union_all
from stackwatch.operators.series import Series, last_non_null
from stackwatch.schemas import UNIT_KEY, UNIT_SENSORS
from stackwatch.sources.scratch import materialize
from stackwatch.sources.tables import create_small_dataframe

# This fault only appears in plant-level sensors, never in unit-level ones.
_PLANT_FAULT = "irradiance_drift"


def evaluate_signatures(
    readings: DataFrame,
    intervals: DataFrame,
    units: DataFrame,
    signatures: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute each signature's confusion matrix and detection delay on the aligned rows of registered units.

    A row is positive while the signature's fault is commanded on its unit, regardless of other faults. An interval
    is detected at its first flagged row. Every signature gets an output row, even if there are no readings.
    """
    signatures = signatures or {
        name: condition
        for name, condition in fault_signatures().items()
        if name != _PLANT_FAULT
    }
    intervals = materialize(intervals)
    is_flagged = F.col("flagged")
    is_positive = F.col("start_at").isNotNull()
    # All negatives of a fault form one group, which partial aggregation reduces to one row per task before the shuffle.
    interval_stats = (
        _label_and_flag_rows(readings, intervals, units, signatures)
        .groupBy("fault", "start_at", F.when(is_positive, F.col("el")).alias("el"))
        .agg(
            F.count_if(is_flagged).alias("n_flagged"),
            F.count_if(~is_flagged).alias("n_quiet"),
            F.min(F.when(is_flagged, seconds_between("start_at", "event_time"))).alias(
                "delay"
            ),
        )
    )
    commanded_faults = intervals.filter(F.col("fault").isin(*signatures)).select(
        "fault", "command_id"
    )
    all_faults = create_small_dataframe(
        readings.sparkSession, [{"fault": name} for name in signatures], "fault string"
    )

    def sum_where(count_col: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(count_col))), F.lit(0))

    tp, fp, fn, tn = (
        sum_where(count_col, condition)
        for count_col in ("n_flagged", "n_quiet")
        for condition in (is_positive, ~is_positive)
    )
    return (
        union_all([interval_stats, commanded_faults, all_faults])
        .groupBy("fault")
        .agg(
            *(tp.alias("tp"), fp.alias("fp"), fn.alias("fn"), tn.alias("tn")),
            divide_or_zero(tp, tp + fp).alias("precision"),
            divide_or_zero(tp, tp + fn).alias("recall"),
            f1_score(tp, tp + fp, tp + fn).alias("f1"),
            F.count("command_id").alias("n_intervals"),
            F.count("delay").alias("detected_intervals"),
            F.avg("delay").alias("mean_delay_seconds"),
        )
    )


def _label_and_flag_rows(
    readings: DataFrame,
    intervals: DataFrame,
    units: DataFrame,
    signatures: Mapping[str, Column],
) -> DataFrame:
    """Return each aligned row once per fault, with ``flagged`` and the ``start_at`` of its containing interval, if any.

    A fault's intervals never overlap on a unit, so the sort that forward-fills sensor values also forward-fills
    the latest interval of each fault. This avoids a range join between rows and intervals.
    """
    event_time = F.col("event_time")
    interval = F.struct("start_at", "end_at")
    interval_starts = intervals.filter(
        ~null_to_false(F.col("end_at") <= F.col("start_at"))
    ).select(
        *UNIT_KEY,
        F.col("start_at").alias("event_time"),
        F.col("fault").alias("commanded"),
        interval.alias("span"),
    )
    timeline = union_all([pivot_unit_readings(readings), interval_starts]).withColumn(
        "is_row", F.col("commanded").isNull()
    )
    latest_interval_aggs = {
        f"_{name}": last_non_null(F.when(F.col("commanded") == name, F.col("span")))
        for name in signatures
    }
    series = Series.of(timeline, UNIT_KEY, ["event_time", "is_row"])
    filled = (
        series.running(**forward_fill_aggregates(UNIT_SENSORS), **latest_interval_aggs)
        .join(units.select(*UNIT_KEY))
        .rows
    )

    def evaluate_signature(name: str, condition: Column) -> Column:
        latest_interval = F.col(f"_{name}")
        start_at = F.when(
            ~null_to_false(latest_interval["end_at"] <= event_time),
            latest_interval["start_at"],
        )
        return F.struct(
            F.lit(name).alias("fault"),
            null_to_false(condition).alias("flagged"),
            start_at.alias("start_at"),
        )

    return filled.filter("is_row").select(
        "el",
        event_time,
        F.inline(F.array(*[evaluate_signature(*item) for item in signatures.items()])),
    )
