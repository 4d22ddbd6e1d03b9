"""Tests for publishing a training set as a named table and as plain files at stable paths."""

import math
import uuid

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from stackwatch.operators.series import Series
from stackwatch.plans.publishing import publish, publish_training_table
from stackwatch.schemas import FAILURE_RUNS
from stackwatch.sources.files import Location
from stackwatch.sources.tables import read_table, create_small_dataframe, table_path
from tests.building import as_if_large, failure_row, to_records
from tests.comparing import assert_same_rows

FIRST_RELEASE = [
    failure_row(run, time, 9.0 - time) for run in range(12) for time in (3.0, 1.0, 2.0)
]
SECOND_RELEASE = [
    failure_row(0, 1.0, math.inf, power=None, fault_type='leak, "slow"'),
    failure_row(40, 0.1 + 0.2, 1e-300),
]


@pytest.fixture
def name(spark):
    yield (table_name := f"runs_{uuid.uuid4().hex}")
    spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def read_published_outputs(spark, table_name, output_dir) -> list[list[dict]]:
    """Return the rows of the table (read with Spark) and of the Parquet and CSV exports (read with DuckDB)."""
    column_types = dict(column.split() for column in FAILURE_RUNS.split(", "))
    scans = (
        f"read_parquet('{output_dir}/parquet/*.parquet')",
        f"read_csv('{output_dir}/csv/*.csv', types = {column_types})",
    )
    exported_rows = [
        duckdb.sql(f"FROM {scan} ORDER BY run_id, run_time")
        .to_arrow_table()
        .to_pylist()
        for scan in scans
    ]
    return [to_records(spark.table(table_name), "run_id", "run_time"), *exported_rows]


def test_failed_publish_keeps_table_consistent_and_successful_publish_replaces_all_outputs(
    spark, tmp_path, name
):
    first_df, second_df = (
        create_small_dataframe(spark, rows, FAILURE_RUNS)
        for rows in (FIRST_RELEASE * 2, SECOND_RELEASE)
    )
    report = to_records(publish(first_df, name, tmp_path, buckets=3))
    assert [(row["path"], row["n_rows"]) for row in report] == [
        (path, 36) for path in (name, f"{tmp_path}/parquet", f"{tmp_path}/csv")
    ]
    first_release_files = {file.name for file in tmp_path.rglob("part-*")}
    with pytest.raises(PySparkException):
        publish(
            second_df.repartition(2).filter(F.assert_true(F.rand() < 0).isNull()),
            name,
            tmp_path,
        )
    assert (
        read_published_outputs(spark, name, tmp_path)
        == [sorted(FIRST_RELEASE, key=lambda row: (row["run_id"], row["run_time"]))] * 3
    )

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ZeroDivisionError):
        original_move_to = Location.move_to
        patch.setattr(
            Location,
            "move_to",
            lambda src, dst: (
                1 / 0 if dst == f"{tmp_path}/csv" else original_move_to(src, dst)
            ),
        )
        publish(second_df, name, tmp_path)
    assert to_records(spark.table(name), "run_id") == SECOND_RELEASE
    publish(second_df, name, tmp_path)
    assert read_published_outputs(spark, name, tmp_path) == [SECOND_RELEASE] * 3
    assert first_release_files < {file.name for file in tmp_path.rglob("part-*")}


def test_table_is_bucketed_and_sorted_so_windows_need_no_shuffle(
    spark, small_data, tmp_path, name
):
    publish_training_table(
        spark,
        table_path(small_data, "labelled_runs"),
        name,
        tmp_path,
        "",
        labelled=True,
        buckets=3,
    )
    published_df = spark.table(name)
    assert_same_rows(
        published_df, read_table(spark, small_data, "labelled_runs").distinct()
    )
    assert len(published_df.inputFiles()) <= 3
    for file in published_df.inputFiles():
        keys = [
            tuple(row.values())
            for row in pq.read_table(
                file, columns=["electrolyser_id", "run_time"]
            ).to_pylist()
        ]
        assert keys == sorted(keys)
    lagged_df = (
        Series.of(published_df, ["electrolyser_id"], ["run_time"])
        .previous(before="water_flow")
        .rows
    )
    assert "Exchange" not in lagged_df._jdf.queryExecution().executedPlan().toString()


def test_skewed_run_is_written_by_multiple_tasks(spark, tmp_path, name):
    df = create_small_dataframe(
        spark,
        [*FIRST_RELEASE, *(failure_row(99, time // 2, 900.0) for time in range(1600))],
        FAILURE_RUNS,
    )
    with as_if_large(spark, longest_series=100):
        publish(df, name, tmp_path, formats=[], buckets=4)
    assert (
        max(pq.read_table(file).num_rows for file in spark.table(name).inputFiles())
        < 400
    )
    assert_same_rows(
        spark.table(name).filter("run_id = 99"), df.filter("run_id = 99").distinct()
    )


def test_publish_does_not_overwrite_unrelated_tables_or_directories(
    spark, tmp_path, name
):
    df = create_small_dataframe(spark, SECOND_RELEASE, FAILURE_RUNS)
    (tmp_path / "csv").mkdir()
    with pytest.raises(
        ValueError, match="csv holds something other than an earlier publication"
    ):
        publish(df, name, tmp_path)
    df.write.saveAsTable(name, path=f"{tmp_path}/theirs")
    with pytest.raises(ValueError, match="is no earlier publication"):
        publish(df, name, tmp_path, formats=[])
