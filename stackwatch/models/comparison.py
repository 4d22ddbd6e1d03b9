"""Compare candidate models with the current model on the same rows and failures to decide whether to replace it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.concurrency import in_parallel
from stackwatch.models import stress
from stackwatch.models.saved import SavedModel
from stackwatch.operators.metrics import evaluate, mark_best
from stackwatch.operators.relational import row_key, union_all

_RUN_COUNT_COLUMNS = ["failing_runs", "warned_runs", "runs_gained", "runs_lost"]


def outcomes_by_model(rows: DataFrame, models: Mapping[str, SavedModel]) -> DataFrame:
    """Union all models' outcomes on labelled rows, tagged with ``model_name``. The models must share one horizon."""
    if len(horizons := sorted({model.horizon for model in models.values()})) != 1:
        raise ValueError(
            f"models can be compared for one horizon only, but these have {horizons}"
        )
    run_key, _ = row_key(rows)
    return union_all(
        model.outcomes(rows, run_key, "time_to_failure").withColumn(
            "model_name", F.lit(name)
        )
        for name, model in models.items()
    )


def pair_warnings(
    outcomes: DataFrame, run_key: str, current_model_name: str
) -> DataFrame:
    """Return one row per failing run and model, with its ``warning`` and the current model's ``warning_in_use``.

    Both are lead times: the seconds to failure at the first alarm within the horizon, or null if there is none.
    Alarms before the horizon are false positives and are ignored here.
    """
    lead_time = F.max(F.when(F.col("alarm"), F.col("time_to_failure"))).alias("warning")
    warnings = outcomes.filter("positive").groupBy(run_key, "model_name").agg(lead_time)
    current_lead_time = F.max(
        F.when(F.col("model_name") == current_model_name, F.col("warning"))
    )
    return warnings.withColumn(
        "warning_in_use", current_lead_time.over(Window.partitionBy(run_key))
    )


def compare_models(
    rows: DataFrame,
    models: Mapping[str, SavedModel],
    outcomes: DataFrame,
    warnings: DataFrame,
) -> DataFrame:
    """Return one row of metrics per model, from ``outcomes_by_model`` and ``pair_warnings`` on distinct ``rows``.

    ``runs_gained`` counts failures that the model detects and the current model misses; ``runs_lost`` is the reverse.
    ``noise_f1`` and ``missing_f1`` are its F1 at the highest noise level and missing-data rate. The model with the
    highest F1 is marked as best, with ties broken by the order of ``models``.
    """
    is_warned = F.isnotnull("warning")
    is_warned_by_current = F.isnotnull("warning_in_use")
    conditions = (
        F.lit(True),
        is_warned,
        is_warned & ~is_warned_by_current,
        is_warned_by_current & ~is_warned,
    )
    run_stats = warnings.groupBy("model_name").agg(
        *[
            F.count_if(condition).alias(name)
            for name, condition in zip(_RUN_COUNT_COLUMNS, conditions, strict=True)
        ],
        F.avg("warning").alias("mean_warning"),
    )
    stress_results = in_parallel(
        rows.sparkSession,
        [partial(_evaluate_under_noise, rows, *item) for item in models.items()],
    )
    model_position = F.array_position(F.lit(list(models)), F.col("model_name"))
    metrics = union_all(stress_results).join(
        evaluate(outcomes, ["model_name"]), "model_name"
    )
    return mark_best(
        metrics.join(run_stats, "model_name", "left").fillna(0, _RUN_COUNT_COLUMNS),
        tiebreak=model_position,
    )


def _evaluate_under_noise(rows: DataFrame, name: str, model: SavedModel) -> DataFrame:
    missing_data_metrics = stress.missing_data_robustness(
        rows, model, [max(stress.MISSING_RATES)]
    )
    return stress.noise_robustness(rows, model, [max(stress.NOISE_LEVELS)]).select(
        F.lit(name).alias("model_name"),
        F.lit(model.model_type).alias("model_type"),
        F.col("f1").alias("noise_f1"),
        missing_data_metrics.select("f1").scalar().alias("missing_f1"),
    )
