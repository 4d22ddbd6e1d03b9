from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwatch.functions.measurements import efficiency
from stackwatch.operators.features import (
    FeatureSet,
    cell_balance_features,
    engineer_features,
    feature_names,
    rolling_features,
)
from stackwatch.schemas import CELLS, FAILURE_RUNS
from stackwatch.sources.tables import create_small_dataframe
from tests.building import failure_row, to_records, setting
from tests.comparing import assert_same_rows


def test_rolling_statistics_match_numpy_for_every_window(spark, either_way):
    rng = Random(0)
    noisy_values = [
        rng.choice([None, rng.random(), rng.random(), 700 * rng.random()])
        for _ in range(150)
    ]
    values_by_run = {
        1: noisy_values + [None] * 20 + [1.0, 2.0],
        2: [5.0],
        3: [None, None],
        4: [float(step) for step in range(30)],
    }
    rows = [
        {"run_id": run_id, "run_time": float(step**2), "x": value}
        for run_id, values in values_by_run.items()
        for step, value in enumerate(values)
    ]
    df = create_small_dataframe(
        spark, rows + rows[:9], "run_id int, run_time double, x double"
    )
    window_sizes = (1, 2, 7, 13)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "5"):
        result = to_records(
            rolling_features(df, FeatureSet(sensors=["x"], frame_sizes=window_sizes)),
            "run_id",
            "run_time",
        )

    assert len(result) == len(rows)
    for row in result:
        end = int(row["run_time"] ** 0.5) + 1
        for size in window_sizes:
            window = np.array(
                values_by_run[row["run_id"]][max(0, end - size) : end], dtype=float
            )
            valid_indices = np.flatnonzero(~np.isnan(window))
            valid_values = window[valid_indices]
            expected = dict.fromkeys(("mean", "min", "max", "std", "slope"))
            if len(valid_values) > 0:
                expected.update(
                    mean=valid_values.mean(),
                    min=valid_values.min(),
                    max=valid_values.max(),
                )
            if len(valid_values) > 1:
                expected.update(
                    std=valid_values.std(ddof=1),
                    slope=np.polyfit(valid_indices, valid_values, 1)[0],
                )
            assert {
                name: row[f"x_{name}_{size}s"] for name in expected
            } == pytest.approx(expected, abs=1e-9)


def test_constant_values_after_spike_have_zero_std_and_slope(spark):
    rows = [
        {"run_id": 1, "run_time": step, "x": 1e9 if step == 3 else 1.837}
        for step in range(14)
    ]
    df = create_small_dataframe(spark, rows, "run_id int, run_time double, x double")
    last_row = to_records(
        rolling_features(df, FeatureSet(sensors=["x"], frame_sizes=[10])), "run_time"
    )[-1]
    assert (last_row["x_mean_10s"], last_row["x_std_10s"], last_row["x_slope_10s"]) == (
        1.837,
        0.0,
        0.0,
    )


def test_rejects_unknown_statistics(spark):
    df = create_small_dataframe(spark, [], "run_id int, run_time double, x double")
    with pytest.raises(ValueError, match="statistics"):
        rolling_features(df, FeatureSet(sensors=["x"], statistics=["mode"]))


def test_cell_skew_and_kurtosis_require_five_cells_with_nonzero_variance(spark):
    cases = [
        (1.0, 2.0, 3.0, 4.0, 10.0),
        (1.97,) * 5,
        (1.0, None, 3.0, 5.0, None),
        (None,) * 5,
    ]
    rows = [
        failure_row(1, time, 9, **dict(zip(CELLS, cells, strict=True)))
        for time, cells in enumerate(cases)
    ]
    uneven, equal, partial, empty = to_records(
        cell_balance_features(create_small_dataframe(spark, rows, FAILURE_RUNS)),
        "run_time",
    )
    assert (uneven["cell_voltage_skew"], uneven["cell_voltage_kurt"]) == pytest.approx(
        (1.13842, -0.212), abs=1e-5
    )
    assert (
        equal["cell_voltage_std"],
        equal["cell_voltage_skew"],
        equal["cell_1_deviation"],
    ) == (0.0, None, 0.0)
    assert (
        partial["cell_voltage_std"],
        partial["cell_voltage_kurt"],
        partial["cell_4_deviation"],
    ) == (2.0, None, 2.0)
    assert (empty["cell_voltage_spread"], empty["cell_voltage_std"]) == (None, None)


def test_feature_table_drops_warm_up_rows_and_has_no_lookahead(spark):
    run_lengths = {1: 60, 2: 61, 3: 90}
    rows = [
        failure_row(run_id, time, length - time, stack_current=run_id + time % 7 / 10)
        for run_id, length in run_lengths.items()
        for time in range(length)
    ]
    runs_df = create_small_dataframe(spark, rows, FAILURE_RUNS)
    features_df = engineer_features(runs_df)
    assert len(feature_names(features_df)) == 289
    assert dict(features_df.groupBy("run_id").count().collect()) == {2: 1, 3: 30}

    is_before_cutoff = (F.col("run_id") == 3) & (F.col("run_time") < 75)
    assert_same_rows(
        features_df.filter(is_before_cutoff),
        engineer_features(runs_df.filter(is_before_cutoff)),
    )


def test_efficiency_in_logged_units_and_as_fraction(spark):
    df = create_small_dataframe(spark, [failure_row(1, 0, 9)], FAILURE_RUNS).select(
        efficiency(), efficiency(as_fraction=True)
    )
    assert tuple(df.first()) == pytest.approx((0.000219, 0.787), rel=0.005)
