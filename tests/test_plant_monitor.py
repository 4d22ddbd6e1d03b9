"""Tests for the streaming job that maintains all live plant tables concurrently."""

import pytest

from stackwatch.sources.tables import table_path, table_paths
from stackwatch.streaming.ingest import StatusLog
from stackwatch.streaming.plant import (
    MonitorComponentError,
    PlantMonitor,
    plant_overview,
    run_plant_monitoring,
)
from tests.building import write_source_slice, to_records
from tests.comparing import assert_same_rows, expected_result


def test_error_names_failed_component_and_restart_does_not_lose_or_duplicate_rows(
    spark, odd_data, tmp_path
):
    sources = ("broker_messages", "fault_commands")
    output_path = f"{tmp_path}/output"
    landing_paths = [f"{tmp_path}/{name}" for name in sources]
    reference_paths = table_paths(odd_data, "plant_units", "fault_catalog")

    def write_landing_files(start: float, end: float) -> None:
        for name in sources:
            write_source_slice(table_path(odd_data, name), tmp_path / name, start, end)

    def process_batch_then_fail(batch_df):
        StatusLog.absorb(monitor.statuses, batch_df)
        if not batch_df.isEmpty():
            raise OSError("stopped by the test")

    write_landing_files(0.0, 0.4)
    monitor = PlantMonitor(spark, output_path, *reference_paths)
    monitor.statuses.absorb = process_batch_then_fail
    with pytest.raises(
        MonitorComponentError, match="part 'status log' failed: stopped by the test"
    ):
        monitor.run(*landing_paths, interval="1 second")
    assert not spark.streams.active
    assert plant_overview(spark, output_path).filter("n_messages > 0").count() > 0

    write_landing_files(0.4, 1.0)
    overview_df = run_plant_monitoring(
        spark, *landing_paths, *reference_paths, output_path
    )
    assert_same_rows(overview_df, expected_result("run_plant_monitoring", odd_data))
    tables = {
        "ingest_status_log": monitor.statuses,
        "live_unit_dashboard": monitor.dashboard,
        "stream_cell_health": monitor.cells,
        "stream_dropouts": monitor.dropouts,
    }
    for name, table in tables.items():
        assert_same_rows(table.read(), expected_result(name, odd_data))


def test_overview_lists_registered_plants_before_any_data_arrives(
    spark, small_data, tmp_path
):
    (tmp_path / "landing").mkdir()
    landing_path = f"{tmp_path}/landing"
    reference_paths = table_paths(small_data, "plant_units", "fault_catalog")
    plants = to_records(
        run_plant_monitoring(
            spark, landing_path, landing_path, *reference_paths, f"{tmp_path}/output"
        )
    )
    assert plants
    for plant in plants:
        assert (
            plant["n_messages"],
            plant["last_received_at"],
            plant["error_cells"],
        ) == (0, None, 5 * plant["n_units"])
