from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stackwatch.concurrency import in_parallel
from stackwatch.plans.upkeep import archive_dates, compact_table, export_table
from stackwatch.schemas import FAILURE_RUNS, MEASUREMENTS, STACK_STATES
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import checkpoint_root, materialize, releasing_scratch
from stackwatch.sources.store import (
    DatePartitionedTable,
    TableLayout,
    StoredTable,
    read_saved,
    save_table,
)
from stackwatch.sources.tables import read_dataset, read_parquet, create_small_dataframe
from stackwatch.sources.text_lines import read_numbered_lines
from stackwatch.sources.versions import RETENTION_SETTING
from stackwatch.streaming.base import (
    date_partitioned_layout,
    read_overlapping_time_ranges,
)
from stackwatch.streaming.safety import TripLatch
from tests.building import at, failure_row, to_records, setting, state, write_parquet
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_saved_table_round_trips_exactly(spark, tmp_path, file_format):
    texts = [None, "", " padded ", 'a, "b"', "two\nlines", "back\\slash", "圧力"]
    numbers = [None, float("inf"), -float("inf"), 0.1 + 0.2, 1e-300, 0.0, 123456789.125]
    rows = [
        {"id": index, "text": text, "number": number, "time": at(index + 0.000001)}
        for index, (text, number) in enumerate(zip(texts, numbers, strict=True))
    ]
    save_table(
        create_small_dataframe(
            spark, rows, "id int, text string, number double, time timestamp"
        ),
        tmp_path,
        file_format,
    )
    assert to_records(read_saved(spark, tmp_path), "id") == rows


def test_overwrite_preserves_previous_snapshot_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    first_df = save_table(spark.range(5), tmp_path)
    save_table(spark.range(2), tmp_path)
    assert read_saved(spark, tmp_path).count() == 2
    assert first_df.count() == 5
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    save_table(spark.range(5), tmp_path)
    with pytest.raises(PySparkException):
        save_table(
            spark.range(100).filter(F.assert_true(F.col("id") < 99).isNull()), tmp_path
        )
    assert read_saved(spark, tmp_path).count() == 5
    assert (
        save_table(spark.range(7), tmp_path).count()
        == read_saved(spark, tmp_path).count()
        == 7
    )


@pytest.mark.parametrize("precedence", [(), ("rank",)])
def test_repeated_upserts_match_reference_and_limit_directory_count(
    spark, tmp_path, precedence
):
    table = StoredTable(
        spark,
        tmp_path,
        TableLayout(partition_by=["part"], keys=["key"], precedence=precedence),
    )
    expected_by_key = {}
    for batch_id in range(11):
        rows = [
            {"key": key, "part": key % 2, "rank": (batch_id * 7 + key) % 11}
            for key in range(batch_id % 4, 9, batch_id + 1)
        ]
        with setting(spark, RETENTION_SETTING, "0"):
            table.upsert(
                create_small_dataframe(
                    spark, rows, "key int, part int, rank int"
                ).coalesce(1)
            )
        for row in rows:
            if (
                not precedence
                or row["rank"] > expected_by_key.get(row["key"], {"rank": -1})["rank"]
            ):
                expected_by_key[row["key"]] = row
    expected_rows = [expected_by_key[key] for key in sorted(expected_by_key)]
    assert to_records(read_saved(spark, tmp_path), "key") == expected_rows
    assert len(table.paths()) == len(list(tmp_path.iterdir())) == 4

    compact_table(spark, tmp_path)
    (compacted_path,) = table.paths()
    assert to_records(spark.read.parquet(compacted_path), "key") == expected_rows


def test_date_partitioned_table_is_append_only_and_archives_to_plain_parquet(
    spark, tmp_path
):
    table_path = tmp_path / "live"
    archive_path = f"{tmp_path}/archive"
    table, expected_by_key, n_written, files = (
        DatePartitionedTable(spark, table_path, date_partitioned_layout("key")),
        {},
        0,
        set(),
    )
    for batch_id in range(64):
        days = {1 + batch_id // 8, 1} if batch_id == 30 else {1 + batch_id // 8}
        rows = [
            {"key": key, "event_date": date(2025, 6, day), "turn": batch_id}
            for day in days
            for key in (9, batch_id % 4)
        ]
        with setting(spark, RETENTION_SETTING, "0"):
            table.upsert(
                create_small_dataframe(
                    spark, rows, "key int, event_date date, turn int"
                ).coalesce(1)
            )
        expected_by_key |= {(row["event_date"], row["key"]): row for row in rows}
        previous_files, files, n_written = (
            files,
            set(table_path.rglob("*.parquet")),
            n_written + len(rows),
        )
        assert previous_files < files and sorted(
            int(file.parent.name[-2:]) for file in files - previous_files
        ) == sorted(days)
        if batch_id == 6:
            snapshot_df = table.read()
            snapshot_count = len(expected_by_key)
    expected_rows = [expected_by_key[key] for key in sorted(expected_by_key)]
    assert (
        to_records(read_saved(spark, table_path), "event_date", "key") == expected_rows
    )
    assert (
        snapshot_df.count() == snapshot_count
        and spark.read.parquet(str(table_path)).count() == n_written
    )

    assert (
        archive_dates(spark, table_path, archive_path, before="2025-06-03").count() == 2
    )
    assert to_records(
        archive_dates(spark, table_path, archive_path, before="2025-06-04")
    ) == [{"event_date": date(2025, 6, 3)}]
    assert (
        to_records(spark.read.parquet(archive_path), "event_date", "key")
        == expected_rows[:15]
    )
    export_table(spark, table_path, tmp_path / "exported")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/exported"), table.read())


def test_uncommitted_write_is_invisible_and_retry_adds_no_duplicates(spark, tmp_path):
    table, first_df, second_df = (
        DatePartitionedTable(spark, tmp_path, date_partitioned_layout("id")),
        spark.range(2),
        spark.range(1, 5),
    )
    first_df, second_df = (
        df.withColumn("event_date", F.lit(date(2025, 6, 1)))
        for df in (first_df, second_df)
    )
    table.upsert(first_df)
    table.layout.write(
        second_df.withColumn("_write", F.lit(1).cast("long")), table.folder
    )
    assert table.read().count() == 2
    table.upsert(second_df)
    assert table.read().count() == 5


def test_late_message_does_not_load_intervening_time_range(spark):
    stored_df = spark.range(86_400).selectExpr(
        "timestamp_seconds(id) AS at", "DATE '1970-01-01' AS event_date"
    )
    batch_df = create_small_dataframe(
        spark, [{"at": at(second)} for second in (100, 80_000, 80_009)], "at timestamp"
    )
    assert (
        read_overlapping_time_ranges(
            lambda predicate: stored_df, batch_df, "at"
        ).count()
        == 11
    )


def test_missing_input_column_raises_instead_of_reading_null(spark, tmp_path):
    renamed_schema = STACK_STATES.replace("water_flow", "water")
    path = write_parquet(
        tmp_path / "my states" / "part.parquet", [state(1, 0.0)], renamed_schema
    )
    with pytest.raises(ValueError, match="missing columns: water_flow"):
        read_parquet(spark, path, STACK_STATES)
    with pytest.raises(ValueError, match="missing columns: water_flow"):
        TripLatch(spark, f"{tmp_path}/store").run(
            f"{tmp_path}/my states", f"{tmp_path}/checkpoint"
        )


def test_long_running_stream_rejects_saved_table_as_source(spark, tmp_path):
    save_table(
        create_small_dataframe(spark, [state(1, 0.0)], STACK_STATES),
        tmp_path / "states",
    )
    with pytest.raises(ValueError, match="would miss later writes"):
        TripLatch(spark, f"{tmp_path}/store").run(
            f"{tmp_path}/states", f"{tmp_path}/checkpoint", interval="1 second"
        )


def test_files_with_same_name_have_independent_line_numbers(spark, tmp_path):
    for directory in ("a+1", "b 2"):
        (tmp_path / directory).mkdir()
        (tmp_path / directory / "export.csv").write_text("one\ntwo\n")
    actual = to_records(
        read_numbered_lines(spark, f"{tmp_path}/*/*.csv"), "file_name", "line_no"
    )
    expected = [
        (f"{directory}/export.csv", line_no)
        for directory in ("a+1", "b 2")
        for line_no in (1, 2)
    ]
    assert [(row["file_name"], row["line_no"]) for row in actual] == expected


def test_job_cleans_up_only_its_own_scratch_files_across_threads(spark):
    existing_df = materialize(spark.range(3))
    with releasing_scratch():
        (job_files,) = in_parallel(
            spark, [lambda: materialize(existing_df).inputFiles()]
        )
    assert existing_df.count() == 3 and not any(
        Location(spark, file).exists() for file in job_files
    )


def test_missing_or_incomplete_dataset_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_dataset(spark, f"{tmp_path}/nowhere", FAILURE_RUNS)
    with pytest.raises(FileNotFoundError, match="no saved table"):
        read_saved(spark, tmp_path)
    path = write_parquet(
        tmp_path / "runs.parquet",
        [failure_row(1, 0, 9)],
        FAILURE_RUNS.replace(" power double,", ""),
    )
    with pytest.raises(ValueError, match="missing columns: power"):
        read_dataset(spark, path, FAILURE_RUNS)


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    row = failure_row(7, 3.0, float("inf"), power=None)
    columns = [
        *MEASUREMENTS,
        "is_tripped",
        "fault_type",
        "fault_severity",
        "time_to_failure",
        "run_id",
    ]
    values = [
        "" if row[column] is None else str(row[column])
        for column in ("run_time", *columns)
    ]
    (tmp_path / "runs.csv").write_text(
        ",".join(["timestamp", *columns]) + "\n" + ",".join(values) + "\n"
    )
    assert to_records(read_dataset(spark, f"{tmp_path}/runs.csv", FAILURE_RUNS)) == [
        row
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, either_way):
    files = {
        "a.csv": [f"line {index}" if index % 7 else "" for index in range(300)],
        "b.csv": ["only"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "400"):
        actual = to_records(
            read_numbered_lines(spark, f"{tmp_path}/*.csv"), "file_name", "line_no"
        )
    expected = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_materialize_writes_to_session_checkpoint_dir(spark):
    checkpoint_dir_name = Path(checkpoint_root(spark).removeprefix("file:")).name
    assert all(
        f"/{checkpoint_dir_name}/" in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_checkpoint_root_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))
