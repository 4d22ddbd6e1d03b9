"""Queries on recorded test runs: trips, labels, training sets, features and data quality."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.concurrency import in_parallel
from stackwatch.functions.labels import failure_label
from stackwatch.functions.rules import SafetyLimits
from stackwatch.operators import (
    augment,
    features,
    labelling,
    production,
    quality,
    splits,
    trips,
)
from stackwatch.operators.relational import union_all
from stackwatch.plans import datasets, exports, limits, publishing
from stackwatch.schemas import FAILURE_RUNS
from stackwatch.sources.scratch import materialize, scratch_folder
from stackwatch.sources.tables import read_table, read_tables, table_path, table_paths


def safety_trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the safety violation, latched status and trip reason for each state."""
    return trips.latch_trips(read_table(spark, data_dir, "stack_states"))


def true_time_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds from each state to its run's first trip."""
    return trips.true_time_to_failure(read_table(spark, data_dir, "stack_states"))


def physics_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measured voltage and flows with the values expected from the measured current."""
    return production.physics_residuals(read_table(spark, data_dir, "stack_states"))


def cumulative_hydrogen_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative hydrogen captured in each run and the implied pressure rise."""
    return production.cumulative_hydrogen(read_table(spark, data_dir, "stack_states"))


def build_labelled_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the labelled training set of healthy and faulty runs."""
    input_paths = table_paths(data_dir, "stack_states", "fault_schedule")
    return datasets.build_labelled_dataset(spark, *input_paths, scratch_folder(spark))


def build_run_to_failure_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the ground-truth training set of faulty runs, truncated at their trip."""
    input_paths = table_paths(data_dir, "stack_states", "fault_schedule")
    return datasets.build_run_to_failure_dataset(
        spark, *input_paths, scratch_folder(spark)
    )


def build_augmented_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the labelled training set augmented with synthetic faults and sensor noise."""
    input_paths = table_paths(
        data_dir, "stack_states", "fault_schedule", "fault_catalog"
    )
    return datasets.build_augmented_dataset(spark, *input_paths, scratch_folder(spark))


def rebuild_with_safety_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each run's trip changes with tighter pressure and voltage limits and a looser water flow limit."""
    input_paths = table_paths(data_dir, "stack_states", "fault_schedule")
    candidate_limits = SafetyLimits(
        max_tank_pressure=28.0, min_water_flow=0.4, max_cell_voltage=2.15
    )
    return limits.rebuild_with_safety_limits(
        spark, *input_paths, scratch_folder(spark), candidate_limits
    )


def run_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per injected fault, the runs that tripped and are kept for training, and the runs discarded."""
    return labelling.run_yield(
        *read_tables(spark, data_dir, "stack_states", "fault_schedule")
    )


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's first fault and trip, and whether the run is kept for training."""
    return labelling.run_outcomes(
        *read_tables(spark, data_dir, "stack_states", "fault_schedule")
    )


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each row with whether a failure occurs within each of four prediction horizons."""
    return labelling.horizon_labels(read_table(spark, data_dir, "labelled_runs"))


def load_failure_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the well-formed lines of the CSV exports into typed rows."""
    return exports.load_failure_csv(
        spark, table_path(data_dir, "failure_csv_lines"), scratch_folder(spark)
    )


def merge_failure_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new runs and corrections from the CSV exports into the run-to-failure dataset."""
    input_paths = table_paths(data_dir, "failure_runs", "failure_csv_lines")
    return exports.merge_failure_exports(spark, *input_paths, scratch_folder(spark))


def publish_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dataset, republish it with corrections, and profile each run in the table, Parquet and CSV output."""
    output = scratch_folder(spark)
    name = f"failure_runs_{uuid.uuid4().hex}"
    publish_task = partial(
        publishing.publish_training_table,
        spark,
        table_path(data_dir, "failure_runs"),
        name,
        output,
    )
    try:
        corrected_df, _ = in_parallel(
            spark, [partial(merge_failure_exports, spark, data_dir), publish_task]
        )
        publishing.publish(
            materialize(corrected_df.select(*spark.table(name).columns)), name, output
        )
        published = {
            "table": spark.table(name),
            "parquet": spark.read.parquet(f"{output}/parquet"),
            "csv": spark.read.csv(
                f"{output}/csv", FAILURE_RUNS, header=True, escape='"', multiLine=True
            ),
        }
        profiles = (
            quality.run_profiles(df).select(F.lit(fmt).alias("outlet"), "*")
            for fmt, df in published.items()
        )
        return materialize(union_all(profiles))
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def fault_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of fault types across the rows and runs of the two training sets."""
    table_names = ("labelled_runs", "failure_runs")
    return quality.compare_fault_types(
        {name: read_table(spark, data_dir, name) for name in table_names}
    )


def failure_dataset_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact time-to-failure statistics and report invalid labels."""
    return quality.failure_dataset_checks(read_table(spark, data_dir, "failure_runs"))


def approx_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate time-to-failure statistics per fault type using sketches."""
    return quality.approx_failure_profile(read_table(spark, data_dir, "failure_runs"))


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class balance and the class weights for training at each horizon."""
    return quality.class_balance(read_table(spark, data_dir, "labelled_runs"))


def label_leakage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the measurements for label leakage."""
    return quality.label_leakage(read_table(spark, data_dir, "failure_runs").distinct())


def rolling_sensor_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's mean, standard deviation, minimum and maximum over three trailing window sizes."""
    spec = features.FeatureSet(statistics=("mean", "std", "min", "max"))
    return features.rolling_features(read_table(spark, data_dir, "labelled_runs"), spec)


def rolling_sensor_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's slope over three trailing window sizes."""
    spec = features.FeatureSet(statistics=("slope",))
    return features.rolling_features(read_table(spark, data_dir, "labelled_runs"), spec)


def sensor_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's values lagged by 1, 5 and 10 rows."""
    return features.lag_features(read_table(spark, data_dir, "labelled_runs"))


def cell_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the imbalance across the five cells at each timestamp."""
    return features.cell_balance_features(read_table(spark, data_dir, "labelled_runs"))


def temporal_and_domain_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time encodings, gradients, and efficiency and gas-balance indicators."""
    return features.temporal_and_domain_features(
        read_table(spark, data_dir, "labelled_runs")
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, save and return the labelled dataset with all 289 features, excluding each run's 60 warm-up rows."""
    return datasets.build_feature_table(
        spark, table_path(data_dir, "labelled_runs"), scratch_folder(spark)
    )


def add_sensor_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run-to-failure dataset with reproducible sensor noise added."""
    return augment.add_sensor_noise(read_table(spark, data_dir, "failure_runs"))


def severity_parameter_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each scheduled fault's effect parameters at its severity."""
    parameters = augment.interpolate_fault_parameters(
        *read_tables(spark, data_dir, "fault_schedule", "fault_catalog")
    )
    return parameters.select(
        "schedule_id", "param_name", "run_id", "fault", "severity", "param_value"
    )


def overlay_electrical_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay synthetic faults on the recorded voltages and current."""
    input_dfs = read_tables(
        spark, data_dir, "stack_states", "fault_schedule", "fault_catalog"
    )
    return augment.overlay_faults(*input_dfs, augment.ELECTRICAL_SENSORS)


def overlay_process_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlay synthetic faults on the recorded temperature, pressures, flows and irradiance."""
    input_dfs = read_tables(
        spark, data_dir, "stack_states", "fault_schedule", "fault_catalog"
    )
    return augment.overlay_faults(*input_dfs, augment.PROCESS_SENSORS)


def ordered_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the rows 80/20 in recorded order, so that all test rows come after the training rows."""
    runs = read_table(spark, data_dir, "failure_runs").select(
        "run_id", "run_time", failure_label().alias("label")
    )
    return splits.ordered_split(runs).select(
        "run_id", "run_time", "row_index", "split", "label"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a random 70/15/15 split, stratified by label."""
    return splits.stratified_split(read_table(spark, data_dir, "labelled_runs"))


def expanding_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create three expanding-window cross-validation folds, each validating on rows after its training rows."""
    return splits.expanding_folds(read_table(spark, data_dir, "failure_runs"))


def fault_type_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a split that holds out entire fault types."""
    runs = read_table(spark, data_dir, "failure_runs").select(
        "run_id", "run_time", "fault_type"
    )
    return splits.fault_type_holdout(runs.distinct(), splits.rank_fault_types(runs))


def standardize_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize all measurements using the mean and standard deviation of the training rows."""
    return datasets.standardize_measurements(
        spark, table_path(data_dir, "failure_runs"), scratch_folder(spark)
    )
