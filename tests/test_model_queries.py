"""Check the columns, key uniqueness and invariants of each model query on plant data, with fewer trees for speed."""

from dataclasses import replace

import duckdb
import pytest

from stackwatch.models.classifier import ModelSpec
from stackwatch.queries import modelling
from stackwatch.queries.catalog import all_queries
from stackwatch.schemas import MEASUREMENTS
from tests.overlapping import run_cases_concurrently

METRIC_COLUMNS = "tp fp fn tn precision recall f1 auc"


def f1_invariant_sql(positives_column: str) -> str:
    return f"bool_and(abs(f1 * (tp + fp + {positives_column}) - 2 * tp) < 1e-6)"


# Query name -> (key columns, non-key columns, invariant as a SQL aggregate that must evaluate to true).
EXPECTED_RESULTS = {
    "run_end_to_end_study": (
        "",
        "state_rows dataset_rows feature_rows train_rows test_rows test_positives best_model test_f1 test_auc "
        "total_faults mean_edt claim_validated model_robust rejection_risk",
        "bool_and(state_rows > dataset_rows AND dataset_rows > feature_rows AND feature_rows = train_rows + test_rows)",
    ),
    "run_experiment_suite": (
        "experiment subject",
        "n_rows precision recall f1 auc feature importance",
        "count(DISTINCT experiment) = 4 AND count(feature) = 20",
    ),
    "horizon_sweep": (
        "horizon",
        "n_rows positives test_rows test_positives train_f1 validation_f1 test_precision test_recall test_f1 test_auc",
        "list(horizon ORDER BY positives) = [30, 60, 120, 300] AND min(least(train_f1, validation_f1)) > 0",
    ),
    "run_validation_suite": (
        "",
        "n_rows positive_rate is_balanced severe_imbalance no_future_leakage no_label_leakage quantile_f1 "
        "moving_average_f1 total_faults mean_edt early_prediction_rate claim_validated noise_f1 model_robust "
        "missing_f1 generalization_f1 suspicious_auc rejection_risk",
        "bool_and(rejection_risk = ['HIGH', 'MEDIUM', 'LOW'][1 + claim_validated::INT + model_robust::INT])",
    ),
    "train_and_evaluate_models": (
        "model_name",
        f"train_rows test_rows test_positives imbalanced {METRIC_COLUMNS} suspicious_auc cv_mean_f1 cv_std_f1 is_best",
        "bool_and(tp + fp + fn + tn = test_rows) AND count_if(is_best) = 1 AND max(f1) FILTER (is_best) = max(f1)",
    ),
    "fit_logistic_coefficients": (
        "term",
        "coefficient train_rows objective",
        "count(*) = 18 AND max(objective) < ln(2)",
    ),
    "cross_validate_models": (
        "model_name fold",
        "train_rows train_positives validation_rows validation_positives tp fp f1 mean_f1 std_f1",
        f"list(fold ORDER BY train_rows) = [1, 1, 2, 2, 3, 3] AND {f1_invariant_sql('validation_positives')}",
    ),
    "score_with_saved_model": (
        "run_id run_time",
        "split label pred_proba predicted",
        "count_if(pred_proba BETWEEN 0 AND 1 AND predicted = (pred_proba > 0.5)::INT) = count(*)",
    ),
    "stream_model_scoring": (
        "run_id",
        "last_time trip_time peak_proba last_proba alarm_time edt",
        "bool_and(last_proba <= peak_proba AND (alarm_time IS NULL) = (peak_proba <= 0.5))",
    ),
    "stream_live_failure_risk": (
        "el event_time",
        f"plant {' '.join(MEASUREMENTS)} pred_proba alarm",
        "count_if(pred_proba BETWEEN 0 AND 1 AND alarm = (pred_proba > 0.5)) = count(*)",
    ),
    "model_versus_rules": (
        "",
        "test_rows test_positives rule_f1 quantile_f1 moving_average_f1 model_f1 gain_percent",
        "bool_and(if(rule_f1 = 0, gain_percent IS NULL, abs(rule_f1 * (1 + gain_percent / 100) - model_f1) < 1e-9))",
    ),
    "noise_robustness": (
        "noise_level",
        "n_rows positives tp fp f1 clean_f1 is_robust",
        f1_invariant_sql("positives"),
    ),
    "missing_data_robustness": (
        "missing_rate",
        "n_rows positives blanked_share tp fp f1 clean_f1",
        f"max(abs(blanked_share - missing_rate)) < 0.02 AND {f1_invariant_sql('positives')}",
    ),
    "feature_ablation": (
        "variant",
        "n_features features test_rows test_positives tp fp f1",
        f"list(n_features ORDER BY variant) = [17, 12, 10] AND {f1_invariant_sql('test_positives')}",
    ),
    "unseen_fault_generalization": (
        "",
        "train_faults test_faults train_rows test_rows test_positives tp fp f1 auc",
        "NOT bool_or(list_has_any(split(train_faults, ','), split(test_faults, ',')))",
    ),
    "train_early_predictor": (
        "split",
        f"n_rows positives {METRIC_COLUMNS}",
        "count_if(tp + fn = positives AND tp + fp + fn + tn = n_rows) = 3",
    ),
    "train_supplied_classifier": (
        "run_id run_time",
        "split label pred_proba predicted",
        "count_if(predicted = (pred_proba > 0.5)::INT) = count(*) AND corr(pred_proba, label) > 0.4",
    ),
    "compare_saved_models": (
        "model_name",
        f"model_type noise_f1 missing_f1 n_rows positives {METRIC_COLUMNS} "
        "failing_runs warned_runs runs_gained runs_lost mean_warning is_best",
        "count(DISTINCT warned_runs - runs_gained + runs_lost) = 1 AND count_if(is_best) = 1 "
        f"AND max(f1) FILTER (is_best) = max(f1) AND {f1_invariant_sql('positives')}",
    ),
    "score_raw_states": (
        "run_id run_time",
        "null_inputs pred_proba predicted",
        "count(pred_proba) = count(*) AND min(null_inputs) = 0 AND max(null_inputs) BETWEEN 1 AND 289",
    ),
    "predictor_lead_time_report": (
        "electrolyser_id",
        "n_rows fault_onset_time failure_time peak_proba prediction_time onset_edt failure_edt "
        "onset_status failure_status",
        "bool_and((prediction_time IS NULL) = (peak_proba <= 0.5) "
        "AND (failure_status IS NULL) = (failure_time IS NULL))",
    ),
    "top_feature_importance": (
        "feature_rank",
        "feature importance",
        "list(feature_rank ORDER BY importance DESC, feature) = range(1, 21)",
    ),
}


@pytest.fixture(scope="module")
def model_results(request, spark, data):
    original_estimator = ModelSpec.estimator
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ModelSpec,
            "estimator",
            lambda spec, n_rows: original_estimator(
                replace(spec, trees=2, depth=3), n_rows
            ),
        )
        yield from run_cases_concurrently(
            request, lambda name: all_queries()[name](spark, data).toArrow()
        )


def test_every_model_query_has_expected_results():
    assert set(EXPECTED_RESULTS) == {
        name
        for name, query in all_queries().items()
        if query.__module__ == modelling.__name__
    }


@pytest.mark.slow
@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_columns_key_uniqueness_and_invariants(model_results, name):
    key_columns, value_columns, invariant_sql = EXPECTED_RESULTS[name]
    result = model_results[name].result()
    assert result.column_names == f"{key_columns} {value_columns}".split()
    assert result.num_rows == (
        result.group_by(key_columns.split()).aggregate([]).num_rows
        if key_columns
        else 1
    )
    assert duckdb.from_arrow(result).aggregate(invariant_sql).fetchall() == [(True,)]
