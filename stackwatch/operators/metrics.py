"""Classification metrics for evaluating alarms and scores against labels.

The operators expect a boolean ``positive`` column, plus a boolean ``alarm`` or a ``pred_proba`` score.
Each accepts grouping columns, so many models, splits or scenarios can be evaluated in one job.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.arrays import double_array_literal, count_matching_prefix
from stackwatch.functions.labels import (
    ALARM_THRESHOLD,
    DEFAULT_HORIZON_SECONDS,
    HORIZONS_SECONDS,
    fails_within,
    is_severely_imbalanced,
    is_suspicious_auc,
    raises_alarm,
)
from stackwatch.operators.joins import lookup_join
from stackwatch.operators.series import RunningAggregate, Series, total
from stackwatch.schemas import NO_FAULT
from stackwatch.sources.scratch import materialize

MIN_GROUP_ROWS = 10


def with_outcomes(
    scored: DataFrame,
    horizon: float = DEFAULT_HORIZON_SECONDS,
    threshold: float = ALARM_THRESHOLD,
) -> DataFrame:
    """Add ``positive`` and ``alarm`` to rows with a time to failure and a score."""
    return scored.withColumns(
        {"positive": fails_within(horizon), "alarm": raises_alarm(threshold)}
    )


def usable_scores(score_log: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the distinct score log rows with a non-null score, including any ``extra_columns``."""
    columns = (
        "model_name",
        "run_id",
        "run_time",
        "time_to_failure",
        "pred_proba",
        *extra_columns,
    )
    return score_log.filter(F.col("pred_proba").isNotNull()).select(*columns).distinct()


def divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def f1_score(true_positives: Column, alarms: Column, positives: Column) -> Column:
    return divide_or_zero(2 * true_positives, alarms + positives)


def f1_aggregate(alarm: Column) -> Column:
    """Return an aggregate expression for the F1 score of ``alarm`` against ``positive``."""
    return f1_score(
        F.count_if(alarm & F.col("positive")), F.count_if(alarm), F.count_if("positive")
    )


def percent_gain(score: Column, baseline: Column) -> Column:
    """Return the percentage improvement over the baseline, or null if the baseline is 0."""
    return F.try_divide(100 * (score - baseline), baseline)


def confusion_metrics(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row and positive counts, the confusion matrix, precision, recall and F1 (0 if undefined) per group."""
    positive = F.col("positive")
    alarm = F.col("alarm")
    tp = F.count_if(alarm & positive)
    alarms = F.count_if(alarm)
    positives = F.count_if(positive)
    return outcomes.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        positives.alias("positives"),
        tp.alias("tp"),
        (alarms - tp).alias("fp"),
        (positives - tp).alias("fn"),
        F.count_if(~alarm & ~positive).alias("tn"),
        divide_or_zero(tp, alarms).alias("precision"),
        divide_or_zero(tp, positives).alias("recall"),
        f1_score(tp, alarms, positives).alias("f1"),
    )


def mark_best(metrics: DataFrame, tiebreak: Column | str = "model_name") -> DataFrame:
    """Add an ``is_best`` flag for the model with the highest F1, breaking ties by ``tiebreak`` order."""
    metrics = materialize(metrics)
    best = metrics.orderBy(F.desc("f1"), tiebreak).limit(1).select("model_name")
    return metrics.withColumn("is_best", F.col("model_name") == best.scalar())


def metrics_by_fault_type(
    outcomes: DataFrame, by: Sequence[str] = (), min_rows: int = MIN_GROUP_ROWS
) -> DataFrame:
    """Compute ``confusion_metrics`` per fault type, dropping groups too small to be meaningful."""
    faulty = outcomes.filter(F.col("fault_type") != NO_FAULT)
    return confusion_metrics(faulty, [*by, "fault_type"]).filter(
        F.col("n_rows") >= min_rows
    )


def roc_curve(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one ROC point per distinct score, with the counts and rates of rows scoring at least ``threshold``."""
    class_totals = {
        "_all_positives": total(F.col("_positives")),
        "_all_negatives": total(F.col("_negatives")),
    }
    return _cumulative_counts_by_score(outcomes, by, **class_totals).select(
        *by,
        F.col("pred_proba").alias("threshold"),
        "tp",
        "fp",
        F.try_divide("tp", "_all_positives").alias("tpr"),
        F.try_divide("fp", "_all_negatives").alias("fpr"),
    )


def roc_auc(outcomes: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ROC AUC: the fraction of (positive, negative) pairs ranked correctly, ties counting as half.

    The AUC is null for a single-class group. Pairs are counted per distinct score, without a cross join.
    """
    positives = F.sum("_positives")
    negatives = F.sum("_negatives")
    concordant_pairs = F.sum(
        F.col("_negatives") * (F.col("tp") - F.col("_positives") / 2)
    )
    points = _cumulative_counts_by_score(outcomes, by)
    return points.groupBy(*by).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        F.try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
            "auc"
        ),
    )


def _cumulative_counts_by_score(
    outcomes: DataFrame, by: Sequence[str], **overall: RunningAggregate
) -> DataFrame:
    """Count positives and negatives per distinct score, with running totals in descending score order."""
    counts = outcomes.groupBy(*by, "pred_proba").agg(
        F.count_if("positive").alias("_positives"),
        F.count_if(~F.col("positive")).alias("_negatives"),
    )
    descending = Series.of(
        materialize(counts).withColumn("_falling", -F.col("pred_proba")),
        by,
        ["_falling"],
    )
    return descending.aggregate(
        {"tp": total(F.col("_positives")), "fp": total(F.col("_negatives"))}, overall
    ).rows


def evaluate(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``confusion_metrics`` and ``auc`` per group. This scans ``outcomes`` twice."""
    return confusion_metrics(outcomes, by).join(
        roc_auc(outcomes, by).select(*by, "auc"), list(by)
    )


def auc_by_horizon(
    scores: DataFrame, horizons: Sequence[int] = HORIZONS_SECONDS
) -> DataFrame:
    """Compute the exact AUC per model and horizon, flagging suspiciously high AUCs and severe class imbalance."""
    per_horizon = scores.withColumn("horizon", F.explode(F.lit(list(horizons))))
    aucs = roc_auc(
        per_horizon.withColumn("positive", fails_within(F.col("horizon"))),
        ["model_name", "horizon"],
    )
    positive_rate = F.col("positives") / (F.col("positives") + F.col("negatives"))
    return aucs.withColumns(
        {
            "suspicious_auc": is_suspicious_auc(F.col("auc")),
            "severe_imbalance": is_severely_imbalanced(positive_rate),
        }
    )


def approx_auc_by_fault_type(
    outcomes: DataFrame, max_error: float = 0.005
) -> DataFrame:
    """Approximate the AUC of each fault type's positives against all of a model's negatives, without sorting.

    A mergeable sketch reduces the negatives to k evenly spaced quantiles, and each positive is ranked
    against them. The error is at most 1/(2k) plus the sketch's own error, regardless of the score distribution.
    """
    k = math.ceil(1 / max_error)
    midpoints = double_array_literal([(i + 0.5) / k for i in range(k)])
    negatives = (
        outcomes.filter(~F.col("positive"))
        .groupBy("model_name")
        .agg(
            F.count("*").alias("negatives"),
            F.percentile_approx("pred_proba", midpoints, 20 * k).alias("_marks"),
        )
    )
    positives = (
        outcomes.filter("positive")
        .groupBy("model_name", "fault_type", "pred_proba")
        .count()
    )
    score = F.col("pred_proba")
    quantiles = F.col("_marks")
    count = F.col("count")
    n_below = count_matching_prefix(quantiles, lambda quantile: quantile < score, k)
    n_at_or_below = count_matching_prefix(
        quantiles, lambda quantile: quantile <= score, k
    )
    return (
        lookup_join(
            positives,
            materialize(negatives),
            ["model_name"],
            spread_by=["pred_proba"],
            how="left",
        )
        .withColumn(
            "_wins",
            F.when(quantiles.isNotNull(), count * (n_below + n_at_or_below) / (2 * k)),
        )
        .groupBy("model_name", "fault_type")
        .agg(
            F.sum(count).alias("positives"),
            F.coalesce(F.max("negatives"), F.lit(0)).alias("negatives"),
            (F.sum("_wins") / F.sum(count)).alias("approx_auc"),
        )
    )
