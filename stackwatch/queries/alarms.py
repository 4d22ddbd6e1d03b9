"""Queries on detectors and logged model scores: alarms, classification metrics and lead times."""

from pyspark.sql import DataFrame, SparkSession

from stackwatch.operators import detectors, lead_time, metrics
from stackwatch.plans import validation
from stackwatch.sources.scratch import scratch_folder
from stackwatch.sources.tables import read_table, table_path


def rule_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's fixed-threshold alarm flag and the rules that fired."""
    return detectors.rule_alarms(read_table(spark, data_dir, "labelled_runs"))


def quantile_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows where the current exceeds its exact 75th percentile."""
    return detectors.quantile_alarms(read_table(spark, data_dir, "failure_runs"))


def approx_quantile_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quantile detector with an approximate, sketch-based threshold."""
    return detectors.approx_quantile_summary(
        read_table(spark, data_dir, "failure_runs")
    )


def moving_average_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rows where the current rises two standard deviations above its 30-row moving average."""
    return detectors.moving_average_alarms(read_table(spark, data_dir, "failure_runs"))


def compare_baseline_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three baseline detectors against the 60-second failure label."""
    return detectors.compare_detectors(read_table(spark, data_dir, "failure_runs"))


def rule_warning_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead time of the fixed-threshold rules, in seconds, for each run that tripped."""
    return lead_time.rule_warning_lead_time(read_table(spark, data_dir, "stack_states"))


def classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, precision, recall and F1, and flag the best model."""
    return metrics.mark_best(
        metrics.confusion_metrics(_read_outcomes(spark, data_dir), ["model_name"]).drop(
            "positives"
        )
    )


def metrics_by_fault_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 per model and fault type."""
    metrics_df = metrics.metrics_by_fault_type(
        _read_outcomes(spark, data_dir, "fault_type"), ["model_name"]
    )
    return metrics_df.select(
        "model_name", "fault_type", "n_rows", "precision", "recall", "f1"
    )


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return metrics.roc_curve(_read_outcomes(spark, data_dir), ["model_name"])


def roc_auc_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per model and horizon, and flag unreliable values."""
    return metrics.auc_by_horizon(
        metrics.usable_scores(read_table(spark, data_dir, "model_scores"))
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC per model and fault type to within 0.005, without ranking all logged scores."""
    return metrics.approx_auc_by_fault_type(
        _read_outcomes(spark, data_dir, "fault_type")
    )


def lead_time_to_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from first alarm to fault onset for each model and faulty run."""
    return lead_time.lead_time_to_onset(read_table(spark, data_dir, "model_scores"))


def lead_time_to_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from first alarm to failure for each model and failed run."""
    return lead_time.lead_time_to_failure(read_table(spark, data_dir, "model_scores"))


def lead_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20-bin histogram of each model's lead times."""
    return lead_time.lead_time_histogram(lead_time_to_onset(spark, data_dir))


def lead_time_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outliers of each model's lead times."""
    return lead_time.lead_time_box_stats(lead_time_to_onset(spark, data_dir))


def lead_time_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead times of each model's first ten faulty runs alongside its summary statistics."""
    return lead_time.lead_time_timeline(lead_time_to_onset(spark, data_dir))


def alarm_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep the alarm threshold to compare lead time against missed detections and false alarms."""
    return lead_time.threshold_sweep(read_table(spark, data_dir, "model_scores"))


def early_detection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's lead time and whether it qualifies as early prediction."""
    return validation.early_detection_report(
        spark, table_path(data_dir, "model_scores"), scratch_folder(spark)
    )


def failure_warning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the early detection report with lead time measured to failure, the warning an operator actually gets."""
    scores_path = table_path(data_dir, "model_scores")
    return validation.early_detection_report(
        spark, scores_path, scratch_folder(spark), anchor="failure"
    )


def _read_outcomes(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return metrics.with_outcomes(
        metrics.usable_scores(read_table(spark, data_dir, "model_scores"), *columns)
    )
