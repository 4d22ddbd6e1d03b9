import numpy as np
import pytest
from pyspark.sql import functions as F
from stackwatch.operators.augment import (
    NOISE_TARGET_SENSORS,
    add_sensor_noise,
    build_augmented_training_set,
    overlay_faults,
)
from stackwatch.operators.splits import stratified_split, with_stratified_split
from stackwatch.plans import exports
from stackwatch.queries.recordings import approx_failure_profile, overlay_process_faults
from stackwatch.schemas import FAILURE_RUNS, FAULT_CATALOG, FAULT_SCHEDULE, STACK_STATES
from stackwatch.sources.store import read_saved
from stackwatch.sources.tables import read_table, create_small_dataframe, table_path
from tests.building import failure_row, to_records, state
from tests.comparing import assert_same_rows, expected_result


def test_export_line_counts_reconcile_with_input(spark, odd_data, tmp_path):
    accepted_df = exports.load_failure_csv(
        spark, table_path(odd_data, "failure_csv_lines"), tmp_path
    )
    lines_df = read_table(spark, odd_data, "failure_csv_lines").distinct()
    rejected_df = read_saved(spark, tmp_path / "quarantine")
    (counts,) = to_records(read_saved(spark, tmp_path / "line_counts"))
    assert (
        counts["accepted"] + counts["skipped"] + counts["rejected"]
        == counts["lines"]
        == lines_df.count()
    )
    assert (counts["accepted"], counts["rejected"]) == (
        accepted_df.count(),
        rejected_df.intersect(lines_df).count(),
    )


def test_loads_raw_csv_export(spark, tmp_path):
    valid_line = "3.0," + "1," * 17 + 'FALSE,"pump, ""big""",0.5,inf,12'
    (tmp_path / "export.csv").write_text(
        f"timestamp,and,so,on\r\n{valid_line}\r\n{valid_line[:-9]}\r\n"
    )
    (row,) = to_records(
        exports.load_failure_csv(spark, f"{tmp_path}/export.csv", f"{tmp_path}/out")
    )
    assert (row["line_no"], row["fault_type"], row["time_to_failure"]) == (
        2,
        'pump, "big"',
        float("inf"),
    )
    assert [
        line["line_no"]
        for line in to_records(read_saved(spark, f"{tmp_path}/out/quarantine"))
    ] == [3]


def test_incremental_export_merge_is_idempotent_and_matches_batch(
    spark, odd_data, tmp_path
):
    lines_df = read_table(spark, odd_data, "failure_csv_lines")
    lines_df.withColumn("file", F.col("file_name")).write.partitionBy("file").parquet(
        f"{tmp_path}/in"
    )
    for file_index in (0, 2, 1, 2):
        export_path = f"{tmp_path}/in/file=export-{file_index}.csv/"
        merged_df = exports.merge_failure_exports(
            spark,
            table_path(odd_data, "failure_runs"),
            export_path,
            f"{tmp_path}/store",
        )
    assert_same_rows(merged_df, expected_result("merge_failure_exports", odd_data))


def test_stratified_split_is_exact_deterministic_and_unbiased(spark, either_way):
    ttf_values = [30.0] * 90 + [None, 0.0, 9999.0, float("inf")] * 100 + [61.0]
    rows = [failure_row(i % 7, i, ttf) for i, ttf in enumerate(ttf_values)]
    runs_df = create_small_dataframe(spark, rows + rows[:40], FAILURE_RUNS)
    split_table = stratified_split(runs_df).toArrow()
    split_pdf = split_table.to_pandas()
    assert split_pdf.groupby(["label", "split"]).size().tolist() == [
        61,
        280,
        60,
        14,
        63,
        13,
    ]
    assert (
        split_pdf[split_pdf["label"] == 0]
        .groupby("split")["run_time"]
        .mean()
        .between(240, 340)
        .all()
    )

    wide_df = with_stratified_split(runs_df.repartition(5).distinct())
    assert_same_rows(
        wide_df.select("run_id", "run_time", "split"), split_table.drop(["label"])
    )
    reseeded_pdf = (
        stratified_split(runs_df, seed=1).toPandas().merge(split_pdf, on="run_time")
    )
    assert (reseeded_pdf["split_x"] != reseeded_pdf["split_y"]).mean() > 0.3


def test_sensor_noise_is_gaussian_independent_and_deterministic(spark):
    rows = [failure_row(i % 9, i, 5.0) for i in range(4000)]
    edge_case_row = failure_row(99, 0, 5.0, stack_current=None, water_flow=0.0)
    runs_df = create_small_dataframe(
        spark, [*rows, edge_case_row, edge_case_row], FAILURE_RUNS
    )
    noisy_df = add_sensor_noise(runs_df)
    assert_same_rows(noisy_df, add_sensor_noise(runs_df.repartition(3, "run_id")))

    key_columns = ["run_id", "run_time"]
    noisy_pdf, original_pdf = (
        df.toPandas().set_index(key_columns).sort_index()
        for df in (noisy_df, runs_df.distinct())
    )
    sensors = list(NOISE_TARGET_SENSORS)
    assert noisy_pdf.drop(columns=sensors).equals(original_pdf.drop(columns=sensors))
    assert (
        np.isnan(noisy_pdf["stack_current"].iloc[-1])
        and noisy_pdf["water_flow"].iloc[-1] == 0
    )
    relative_errors = (noisy_pdf[sensors] / original_pdf[sensors] - 1).iloc[:-1]
    tolerance = len(relative_errors) ** -0.5
    assert relative_errors.mean().abs().max() < 0.1 * tolerance
    assert (relative_errors.std() - 0.02).abs().max() < 0.1 * tolerance
    assert (
        np.abs(relative_errors.corr().to_numpy() - np.eye(len(sensors))).max()
        < 5 * tolerance
    )
    assert relative_errors.kurt().abs().max() < 0.4


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_process_fault_overlay_matches_expected_effects(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    actual = overlay_process_faults(spark, data_dir).toArrow()
    expected = expected_result("process_fault_effects", data_dir)
    assert_same_rows(
        actual.drop(["tank_pressure_shown"]), expected.drop(["max_display_error"])
    )
    joined_pdf = actual.to_pandas().merge(
        expected.select(["run_id", "run_time", "max_display_error"]).to_pandas()
    )
    assert (
        joined_pdf["tank_pressure_shown"]
        .isna()
        .equals(joined_pdf["tank_pressure"].isna())
    )
    assert not (
        (joined_pdf["tank_pressure_shown"] - joined_pdf["tank_pressure"]).abs()
        > joined_pdf["max_display_error"]
    ).any()


def test_level_sensor_fault_adds_uniform_noise(spark):
    schedule_entry = {
        "schedule_id": 1,
        "run_id": 1,
        "fault": "level_sensor",
        "start_time": 0.0,
        "synthetic": True,
    }
    catalog_entry = {
        "fault": "level_sensor",
        "param_name": "pressure_noise",
        "severity": 0.5,
        "param_value": 2.0,
    }
    faulted_df = overlay_faults(
        create_small_dataframe(
            spark, [state(1, time) for time in range(3000)], STACK_STATES
        ),
        create_small_dataframe(spark, [schedule_entry], FAULT_SCHEDULE),
        create_small_dataframe(spark, [catalog_entry], FAULT_CATALOG),
    )
    errors = faulted_df.toPandas().eval("tank_pressure_shown - tank_pressure")
    assert errors.quantile([0, 0.25, 0.5, 0.75, 1]).tolist() == pytest.approx(
        [-2, -1, 0, 1, 2], abs=0.12
    )


def test_injected_faults_set_trip_flags_and_labels_in_augmented_set(spark):
    def make_schedule_entry(
        schedule_id: int, fault: str, start: float, end: float, synthetic: bool
    ) -> dict:
        interval = {"start_time": start, "end_time": end}
        return {
            "schedule_id": schedule_id,
            "run_id": 1,
            "fault": fault,
            **interval,
            "synthetic": synthetic,
        }

    schedule = [
        make_schedule_entry(1, "loose_bolt", 1, 2, False),
        make_schedule_entry(2, "telemetry_dropout", 2, 4, True),
        make_schedule_entry(3, "pump_failure", 5, 6, True),
    ]
    catalog_entry = {
        "fault": "pump_failure",
        "param_name": "water_flow_multiplier",
        "severity": 0.5,
        "param_value": 0.25,
    }
    augmented_df = build_augmented_training_set(
        create_small_dataframe(
            spark, [state(1, time) for time in (*range(7), 5)], STACK_STATES
        ),
        create_small_dataframe(spark, schedule, FAULT_SCHEDULE),
        create_small_dataframe(spark, [catalog_entry], FAULT_CATALOG),
    )
    rows = to_records(augmented_df, "run_time")
    assert [
        (row["run_time"], row["fault_type"], row["is_tripped"]) for row in rows
    ] == [
        (0, "none", 0),
        (1, "loose_bolt", 0),
        (4, "none", 0),
        (5, "pump_failure", 1),
        (6, "none", 1),
    ]
    flows = [row["water_flow"] for row in rows]
    assert (
        flows == pytest.approx([1.2, 1.2, 1.2, 0.3, 1.2], rel=0.1)
        and len(set(flows)) == 5
    )
    assert {row["power"] for row in rows} == {9.75 * 1.8}


@pytest.mark.parametrize("tables", ["data", "odd_data"])
def test_approx_failure_profile_is_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    runs_pdf = read_table(spark, data_dir, "failure_runs").distinct().toPandas()
    profile = to_records(approx_failure_profile(spark, data_dir))
    assert {row["fault_type"] for row in profile} == {None, *runs_pdf["fault_type"]}
    for row in profile:
        group_pdf = (
            runs_pdf
            if row["fault_type"] is None
            else runs_pdf[runs_pdf["fault_type"] == row["fault_type"]]
        )
        ttf = group_pdf["time_to_failure"]
        n_runs = group_pdf["run_id"].nunique()
        exact_stats = [
            row[name] for name in ("n_rows", "mean_ttf", "min_ttf", "max_ttf")
        ]
        assert exact_stats == pytest.approx(
            [len(ttf), ttf.mean(), ttf.min(), ttf.max()]
        )
        assert abs(row["approx_runs"] - n_runs) <= max(2, 0.05 * n_runs)
        for name, quantile in (("q1_ttf", 0.25), ("median_ttf", 0.5), ("q3_ttf", 0.75)):
            assert (ttf <= row[name]).sum() >= (quantile - 0.005) * len(ttf) - 1
            assert (ttf < row[name]).sum() <= (quantile + 0.005) * len(ttf) + 1
