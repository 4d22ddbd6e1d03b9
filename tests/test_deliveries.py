"""Tests for schema drift across state files. The invalid files are synthetic."""

from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.errors import StreamingQueryException

from stackwatch.plans.deliveries import load_state_deliveries, stream_state_deliveries
from stackwatch.schemas import STACK_STATES
from stackwatch.sources import footers
from stackwatch.sources.arrow_files import resolve_arrow_location, to_arrow_uri
from stackwatch.sources.store import StoredTable, read_saved
from stackwatch.sources.tables import read_dataset, read_parquet, create_small_dataframe
from stackwatch.streaming.base import read_source_stream, stopping
from stackwatch.streaming.safety import TripLatch
from tests.building import to_records, state, write_parquet

SCHEMA_WITHOUT_WATER_FLOW = STACK_STATES.replace(" water_flow double,", "")
# File name -> (schema, value overrides, expected validation problems).
FILE_CASES = {
    "plain [1] 100%.parquet": (STACK_STATES, {}, None),
    "deep/er/reversed.parquet": (
        ", ".join(reversed(STACK_STATES.split(", "))),
        {},
        None,
    ),
    "extra.parquet": (f"{STACK_STATES}, note string", {"note": "seen"}, None),
    "nulls.parquet": (STACK_STATES, {"water_flow": None}, None),
    "lacking.parquet": (SCHEMA_WITHOUT_WATER_FLOW, {}, "missing:water_flow"),
    "narrow.parquet": (
        STACK_STATES.replace("array<double>", "array<float>"),
        {},
        "mistyped:cell_voltages",
    ),
    "both.parquet": (
        SCHEMA_WITHOUT_WATER_FLOW.replace("run_time double", "run_time string"),
        {"run_time": "0.0"},
        "missing:water_flow,mistyped:run_time",
    ),
}
EXPECTED_FILE_RESULTS = {
    Path(name).name: (2, problems) for name, (*_, problems) in FILE_CASES.items()
}


def write_delivery_files(directory: Path, file_names: list[str]) -> None:
    for name in file_names:
        schema, overrides, _ = FILE_CASES[name]
        write_parquet(
            directory / name,
            [state(list(FILE_CASES).index(name), 0.0) | overrides] * 2,
            schema,
        )


def collect_file_results(files_df) -> dict:
    assert all(
        file["accepted"] == (file["problems"] is None) for file in to_records(files_df)
    )
    return {
        Path(unquote(file["path"])).name: (file["n_rows"], file["problems"])
        for file in to_records(files_df)
    }


def assert_only_valid_files_loaded(spark, output_dir: Path) -> None:
    loaded_rows = to_records(
        read_saved(spark, output_dir / "states").drop("event_date"), "run_id"
    )
    assert loaded_rows == [
        state(0, 0.0),
        state(1, 0.0),
        state(2, 0.0),
        state(3, 0.0, water_flow=None),
    ]


def test_validates_schema_per_file_with_and_without_pyarrow_access(
    spark, tmp_path, monkeypatch
):
    write_delivery_files(tmp_path / "in", list(FILE_CASES))
    (tmp_path / "in" / "cut off.parquet").write_bytes(b"PAR1 and no more than that")
    with pytest.raises(
        ValueError, match="both.parquet is rejected: missing:water_flow"
    ):
        load_state_deliveries(spark, f"{tmp_path}/in", tmp_path, strict=True)
    assert not StoredTable(spark, tmp_path / "states").exists()

    for _ in range(2):
        files_df = load_state_deliveries(spark, f"{tmp_path}/in", tmp_path)
        assert collect_file_results(files_df) == EXPECTED_FILE_RESULTS | {
            "cut off.parquet": (None, "unreadable")
        }
        assert_only_valid_files_loaded(spark, tmp_path)
        monkeypatch.setattr(footers, "arrow_finds", lambda uri: False)


def test_stream_validates_new_files_and_restarts_without_duplicates(spark, tmp_path):
    paths = f"{tmp_path}/in", str(tmp_path), f"{tmp_path}/checkpoint"
    (tmp_path / "in").mkdir()
    assert stream_state_deliveries(spark, *paths).isEmpty()
    write_delivery_files(tmp_path / "in", list(FILE_CASES)[:2])
    assert stream_state_deliveries(spark, *paths, strict=True).count() == 2
    write_delivery_files(tmp_path / "in", list(FILE_CASES)[2:])
    with pytest.raises(StreamingQueryException, match="both.parquet is rejected"):
        stream_state_deliveries(spark, *paths, strict=True)
    assert (
        collect_file_results(stream_state_deliveries(spark, *paths))
        == EXPECTED_FILE_RESULTS
    )
    assert_only_valid_files_loaded(spark, tmp_path)


@pytest.mark.parametrize("read", [read_parquet, read_dataset])
@pytest.mark.parametrize(("n_files", "faulty"), [(2, 0), (2, 1), (40, 17)])
def test_readers_report_file_with_missing_column(
    spark, tmp_path, read, n_files, faulty
):
    for file_index in range(n_files):
        schema = SCHEMA_WITHOUT_WATER_FLOW if file_index == faulty else STACK_STATES
        write_parquet(
            tmp_path / f"logger-{file_index}.parquet", [state(file_index, 0.0)], schema
        )
    with pytest.raises(
        ValueError, match=f"missing columns: water_flow in .*logger-{faulty}.parquet"
    ):
        read(spark, str(tmp_path), STACK_STATES)


@pytest.mark.parametrize("faulty", [0, 1])
def test_undeclared_column_is_required_in_all_files_only_when_retained(
    spark, tmp_path, faulty
):
    for file_index in range(2):
        schema = SCHEMA_WITHOUT_WATER_FLOW if file_index == faulty else STACK_STATES
        write_parquet(
            tmp_path / f"logger-{file_index}.parquet", [state(file_index, 0.0)], schema
        )
    assert read_dataset(spark, str(tmp_path), SCHEMA_WITHOUT_WATER_FLOW).count() == 2
    for options in ({}, {"schema": SCHEMA_WITHOUT_WATER_FLOW, "keep_others": True}):
        with pytest.raises(
            ValueError,
            match=f"missing columns: water_flow in .*logger-{faulty}.parquet",
        ):
            read_dataset(spark, str(tmp_path), **options)


def test_timestamp_alias_for_run_time_must_be_consistent_across_files(spark, tmp_path):
    declared_schema = "run_id bigint, run_time double"
    write_parquet(
        tmp_path / "a.parquet",
        [{"run_id": 1, "timestamp": 2.0}],
        "run_id int, timestamp float",
    )
    assert to_records(read_dataset(spark, str(tmp_path), declared_schema)) == [
        {"run_id": 1, "run_time": 2.0}
    ]
    write_parquet(
        tmp_path / "b.parquet",
        [{"run_id": 2, "run_time": 3.0}],
        "run_id int, run_time float",
    )
    with pytest.raises(
        ValueError, match="missing columns: (timestamp in .*b|run_time in .*a).parquet"
    ):
        read_dataset(spark, str(tmp_path), declared_schema)


@pytest.mark.parametrize("read", [read_parquet, read_dataset])
def test_readers_discover_partition_columns(spark, tmp_path, read):
    create_small_dataframe(spark, [state(7, 0.0)], STACK_STATES).write.partitionBy(
        "run_id"
    ).parquet(f"{tmp_path}/states")
    assert to_records(read(spark, f"{tmp_path}/states", STACK_STATES)) == [
        state(7, 0.0)
    ]


def test_running_stream_fails_on_missing_column_without_ingesting_file(spark, tmp_path):
    view = TripLatch(spark, f"{tmp_path}/store")
    landing_dir = tmp_path / "in"
    write_delivery_files(landing_dir, ["nulls.parquet"])
    write_delivery_files(tmp_path, ["lacking.parquet"])
    states_df = read_source_stream(
        spark, str(landing_dir), STACK_STATES, None, "100 milliseconds"
    )
    with stopping(
        lambda: view.start(states_df, f"{tmp_path}/checkpoint", "100 milliseconds")
    ) as (query,):
        query.processAllAvailable()
        (tmp_path / "lacking.parquet").rename(landing_dir / "lacking.parquet")
        with pytest.raises(
            StreamingQueryException,
            match="missing columns: water_flow in .*lacking.parquet",
        ):
            query.awaitTermination(120)
    assert [row["run_id"] for row in to_records(view.read())] == [3]


def test_converts_hadoop_uris_to_pyarrow_uris():
    assert (
        to_arrow_uri("s3a://bucket/a%20b/c")
        == to_arrow_uri("s3://bucket/a%20b/c")
        == "s3://bucket/a%20b/c"
    )
    assert (
        to_arrow_uri("wasbs://box@account.blob.core.windows.net/a")
        == "abfss://box@account.dfs.core.windows.net/a"
    )
    with pytest.raises(OSError, match="PyArrow cannot open ozone://volume/a"):
        resolve_arrow_location("ozone://volume/a")
