"""Backtest alternative safety limits on recorded runs before applying them to a stack."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.concurrency import in_parallel
from stackwatch.functions.measurements import run_name
from stackwatch.functions.rules import SafetyLimits
from stackwatch.operators.trips import trip_change, violation_time
from stackwatch.plans.datasets import (
    build_labelled_dataset,
    build_run_to_failure_dataset,
)
from stackwatch.sources.scratch import releasing_scratch, scratch_folder
from stackwatch.sources.store import save_table
from stackwatch.sources.tables import read_parquet
from stackwatch.streaming.safety import TripLatch


@releasing_scratch()
def rebuild_with_safety_limits(
    spark: SparkSession,
    states: str,
    schedule: str,
    output: str,
    limits: SafetyLimits = SafetyLimits(),
) -> DataFrame:
    """Rebuild both training sets and the trip latch with the given limits, and report which trips change.

    Saves the datasets under ``labelled`` and ``run_to_failure``, the latch output under ``run_status``, and a
    comparison of each run's trip with its trip at the standard limits under ``trip_changes``.
    """
    recorded_states = read_parquet(spark, states, schemas.STACK_STATES)

    def run_trip_latch() -> DataFrame:
        # Start from a fresh checkpoint, because a previous execution's state was latched under different limits.
        scratch_dir = scratch_folder(spark)
        return save_table(
            TripLatch(spark, scratch_dir, limits).run(
                states, f"{scratch_dir}/checkpoint"
            ),
            f"{output}/run_status",
        )

    jobs = [
        lambda: build_labelled_dataset(
            spark, states, schedule, f"{output}/labelled", limits=limits
        ),
        lambda: build_run_to_failure_dataset(
            spark, states, schedule, f"{output}/run_to_failure", "parquet", limits
        ),
        run_trip_latch,
    ]
    labelled, failure_runs, run_status = in_parallel(spark, jobs)
    tripped_counts = (
        labelled.filter("is_tripped = 1")
        .groupBy("electrolyser_id")
        .agg(F.count("*").alias("tripped_rows"))
    )
    training_counts = failure_runs.groupBy("run_id").agg(
        F.count("*").alias("training_rows")
    )
    standard_trips = recorded_states.groupBy("run_id").agg(
        F.min(violation_time()).alias("standard_trip_time")
    )
    runs = (
        run_status.join(standard_trips, "run_id")
        .join(training_counts, "run_id", "left")
        .join(tripped_counts, run_name() == F.col("electrolyser_id"), "left")
        .fillna(0, ["tripped_rows", "training_rows"])
    )
    trip_changes = runs.select(
        *(
            "run_id",
            "trip_time",
            "first_reason",
            "reason",
            "tripped_rows",
            "training_rows",
            "standard_trip_time",
        ),
        trip_change(F.col("trip_time"), F.col("standard_trip_time")).alias(
            "trip_change"
        ),
    )
    return save_table(trip_changes, f"{output}/trip_changes")
