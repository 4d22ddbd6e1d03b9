import pytest

from stackwatch.cli import JOBS, VIEWS, main
from stackwatch.sources.store import read_saved
from stackwatch.sources.tables import table_path
from tests.comparing import assert_same_rows, expected_result


@pytest.mark.parametrize(
    "command", [[], *([name] for name in (*JOBS, *VIEWS, "query"))], ids=" ".join
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([*command, "--help"])
    assert "usage: stackwatch" in capsys.readouterr().out


def test_job_accepts_parameters_as_cli_options(spark, small_data, tmp_path):
    scores_path = table_path(small_data, "model_scores")
    assert (
        main(
            [
                "early-detection-report",
                "--scores",
                scores_path,
                "--results",
                str(tmp_path),
                "--threshold",
                "1.0",
            ]
        )
        == 0
    )
    assert read_saved(spark, tmp_path / "lead_time_runs").select(
        "status"
    ).distinct().collect() == [("missed",)]


def test_streaming_view_processes_all_available_input(spark, small_data, tmp_path):
    path_args = ["--store", str(tmp_path), "--checkpoint", f"{tmp_path}/checkpoint"]
    assert (
        main(
            [
                "stream-trip-latch",
                "--source",
                table_path(small_data, "stack_states"),
                *path_args,
            ]
        )
        == 0
    )
    assert_same_rows(
        read_saved(spark, tmp_path / "run_status"),
        expected_result("stream_trip_latch", small_data),
    )


def test_query_writes_result_to_output_path(spark, small_data, tmp_path):
    assert (
        main(
            [
                "query",
                "--name",
                "run_yield",
                "--data-dir",
                small_data,
                "--output",
                str(tmp_path),
            ]
        )
        == 0
    )
    assert_same_rows(
        read_saved(spark, tmp_path), expected_result("run_yield", small_data)
    )


def test_failed_study_exits_nonzero_and_reports_stage(spark, tmp_path, capsys):
    missing_input_args = [
        "--states",
        f"{tmp_path}/missing",
        "--schedule",
        f"{tmp_path}/missing",
    ]
    assert (
        main(
            [
                "run-study",
                *missing_input_args,
                "--output",
                str(tmp_path),
                "--trees",
                "2",
            ]
        )
        == 1
    )
    assert "stage 'dataset' failed" in capsys.readouterr().err
