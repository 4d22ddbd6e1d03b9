from random import Random

import numpy as np
import pytest

from stackwatch.operators import metrics
from stackwatch.queries.alarms import approx_quantile_alarms
from stackwatch.schemas import FAILURE_RUNS, MODEL_SCORES, STACK_STATES
from stackwatch.sources.tables import read_table, create_small_dataframe
from tests.building import to_records, state


def score(
    run_id: int,
    run_time: float,
    time_to_failure: float | None,
    pred_proba: float | None,
    **overrides
) -> dict:
    row = {
        "model_name": "m",
        "run_id": run_id,
        "run_time": run_time,
        "fault_type": "pump_failure",
    }
    return {
        **row,
        "time_to_failure": time_to_failure,
        "pred_proba": pred_proba,
        **overrides,
    }


@pytest.fixture(scope="module")
def three_runs(spark):
    """Return scores for three runs: two alarm at fault onset (45 and 30 seconds before failure), one never alarms."""
    run_specs = {1: (105, 150, 0.8), 2: (150, 180, 0.7), 3: (100, 100, 0.0)}
    rows = [
        score(
            run_id,
            200 * (run_id - 1) + time,
            *(
                (max(0, failure_time - time), pred_proba)
                if time >= onset_time
                else (9999, 0.0)
            )
        )
        for run_id, (onset_time, failure_time, pred_proba) in run_specs.items()
        for time in range(200)
    ]
    return create_small_dataframe(spark, rows, MODEL_SCORES)


def test_roc_auc_counts_ties_as_half_and_is_null_for_single_class(spark):
    rows = [
        score(1, time, *pair)
        for time, pair in enumerate([(99, 0.1), (99, 0.4), (9, 0.4), (9, 0.8)])
    ]
    rows.append(score(1, 0, 9, 0.3, model_name="one class"))
    auc_df = metrics.roc_auc(
        metrics.with_outcomes(create_small_dataframe(spark, rows, MODEL_SCORES)),
        ["model_name"],
    )
    assert [row["auc"] for row in to_records(auc_df, "model_name")] == [0.875, None]


def test_approx_auc_is_within_error_bound_across_score_distributions(spark):
    rng = Random(3)
    samplers = {
        "spread": lambda shift: rng.random() ** (1 - shift),
        "crowded": lambda shift: 0.5 + 1e-7 * (rng.random() + shift),
        "tied": lambda shift: float(rng.random() < 0.2 + shift),
    }
    rows = [score(1, 0, 9, 0.3, model_name="no negatives")]
    for model, sampler in samplers.items():
        rows += [
            score(1, time, None, sampler(0), model_name=model) for time in range(5000)
        ]
        for run_id, shift in enumerate((0, 0.25, 0.5), start=2):
            rows += [
                score(
                    run_id,
                    time,
                    9,
                    sampler(shift),
                    model_name=model,
                    fault_type=str(shift),
                )
                for time in range(100)
            ]
    outcomes_df = metrics.with_outcomes(
        create_small_dataframe(spark, rows, MODEL_SCORES).repartition(4)
    )
    estimates = to_records(metrics.approx_auc_by_fault_type(outcomes_df))
    outcomes_pdf = outcomes_df.toPandas()
    assert len(estimates) == 10
    for row in estimates:
        model_pdf = outcomes_pdf[outcomes_pdf["model_name"] == row["model_name"]]
        negatives = model_pdf.loc[~model_pdf["positive"], "pred_proba"].to_numpy()
        positives = model_pdf.loc[
            model_pdf["positive"] & (model_pdf["fault_type"] == row["fault_type"]),
            "pred_proba",
        ].to_numpy()
        assert (row["positives"], row["negatives"]) == (len(positives), len(negatives))
        exact_auc = (
            (np.sign(positives[:, None] - negatives).mean() + 1) / 2
            if len(negatives)
            else None
        )
        assert row["approx_auc"] == pytest.approx(exact_auc, abs=0.005)


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_approx_quantile_threshold_is_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    runs_pdf = read_table(spark, data_dir, "failure_runs").distinct().toPandas()
    (row,) = to_records(approx_quantile_alarms(spark, data_dir))
    currents = runs_pdf["stack_current"].dropna()
    assert row["threshold"] in set(currents)
    assert (currents <= row["threshold"]).sum() >= 0.749 * len(currents) - 1
    assert (currents < row["threshold"]).sum() <= 0.751 * len(currents) + 1
    is_alarm = runs_pdf["stack_current"] > row["threshold"]
    is_positive = runs_pdf["time_to_failure"].between(0, 60, inclusive="right")
    expected_counts = [
        len(runs_pdf),
        len(currents),
        is_positive.sum(),
        is_alarm.sum(),
        (is_alarm & is_positive).sum(),
    ]
    assert [
        row[name] for name in ("n_rows", "n_values", "positives", "alarms", "tp")
    ] == expected_counts
    assert row["f1"] == pytest.approx(
        2 * row["tp"] / (row["alarms"] + row["positives"])
    )
