"""Column expressions for training labels and alarms."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.functions.rules import null_to_false

# The default prediction horizon, the horizons used in comparisons, and the score above which a model raises an alarm.
DEFAULT_HORIZON_SECONDS = 60
HORIZONS_SECONDS = (30, 60, 120, 300)
ALARM_THRESHOLD = 0.5


def fails_within(horizon: float | Column = DEFAULT_HORIZON_SECONDS) -> Column:
    """Return whether a trip occurs in the next ``horizon`` seconds. False at and after the trip, and for nulls."""
    time_to_failure = F.col("time_to_failure")
    return null_to_false((time_to_failure > 0) & (time_to_failure <= horizon))


def failure_label(horizon: float = DEFAULT_HORIZON_SECONDS) -> Column:
    """Return ``fails_within`` as a binary label (1 or 0)."""
    return fails_within(horizon).cast("int")


def raises_alarm(threshold: float = ALARM_THRESHOLD) -> Column:
    """Return whether ``pred_proba`` is strictly above the threshold. False for null scores."""
    return null_to_false(F.col("pred_proba") > threshold)


def is_balanced(positive_rate: Column) -> Column:
    """Return whether each class has more than 10% of the rows."""
    return null_to_false((positive_rate > 0.1) & (positive_rate < 0.9))


def is_imbalanced(positive_rate: Column) -> Column:
    """Return whether either class has less than 10% of the rows."""
    return null_to_false((positive_rate < 0.1) | (positive_rate > 0.9))


def is_severely_imbalanced(positive_rate: Column) -> Column:
    """Return whether either class has less than 5% of the rows."""
    return null_to_false((positive_rate < 0.05) | (positive_rate > 0.95))


def is_suspicious_auc(auc: Column) -> Column:
    """Return whether the AUC exceeds 0.95, which more often indicates data leakage than a good model."""
    return null_to_false(auc > 0.95)
