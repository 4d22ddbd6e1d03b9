"""Queries that read a table as a stream and return the resulting live view."""

from pyspark.sql import DataFrame, SparkSession

from stackwatch.sources.scratch import scratch_folder
from stackwatch.sources.tables import read_table, table_path, table_paths
from stackwatch.streaming import (
    displays,
    finals,
    ingest,
    periods,
    plant,
    replay,
    safety,
)
from stackwatch.streaming.base import LiveView


def ingest_sensor_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest readings into the time-series store, with one row per sensor and timestamp."""
    return _replay(spark, data_dir, ingest.SensorStore, "broker_messages")


def ingest_status_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one status per unit and timestamp, including trips and their reasons."""
    return _replay(spark, data_dir, ingest.StatusLog, "broker_messages")


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine plant messages that cannot be decoded, with the rejection reason."""
    return _replay(spark, data_dir, ingest.Quarantine, "broker_messages")


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the message stream by dropping redeliveries."""
    return _replay(spark, data_dir, ingest.DistinctMessages, "broker_messages")


def stream_last_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest payload received on each plant topic."""
    return _replay(spark, data_dir, displays.LastPayloads, "broker_messages")


def live_unit_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dashboard row per registered unit, with latest readings, tank fill level and health flags."""
    return _replay(
        spark, data_dir, displays.UnitDashboard, "broker_messages", "plant_units"
    )


def stream_cell_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each cell of every registered unit as ok, warning or error."""
    return _replay(
        spark, data_dir, displays.CellHealth, "broker_messages", "plant_units"
    )


def stream_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rolling statistics for each live sensor."""
    return _replay(spark, data_dir, displays.RollingFeatures, "broker_messages")


def stream_window_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, last value and peak per sensor and four-second window."""
    return _replay(spark, data_dir, periods.PeriodStatistics, "broker_messages")


def stream_window_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fault signatures per unit and four-second window."""
    return _replay(spark, data_dir, periods.PeriodSignatures, "broker_messages")


def stream_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than four seconds in each unit's messages."""
    return _replay(spark, data_dir, periods.Dropouts, "broker_messages")


def stream_active_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the faults still active on each unit after applying the command stream."""
    return _replay(
        spark,
        data_dir,
        safety.ActiveFaults,
        "fault_commands",
        "plant_units",
        "fault_catalog",
    )


def stream_trip_latch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latched safety status of each run."""
    return _replay(spark, data_dir, safety.TripLatch, "stack_states")


def run_plant_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all messages and commands through the stores and dashboards, and return a per-plant summary."""
    input_paths = table_paths(
        data_dir, "broker_messages", "fault_commands", "plant_units", "fault_catalog"
    )
    return plant.run_plant_monitoring(spark, *input_paths, scratch_folder(spark))


def stream_outage_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alarm per outage: over four seconds with no messages from a unit, a plant or the whole fleet."""
    return _replay_as_received(spark, data_dir, finals.OutageAlarms)


def stream_final_fault_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit fault signatures for finalized four-second windows, using readings at most ten seconds late."""
    return _replay_as_received(spark, data_dir, finals.FaultAlerts)


def stream_timely_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated messages that arrived within ten seconds of their event time, using bounded state."""
    return _replay_as_received(spark, data_dir, finals.TimelyMessages)


def stream_replay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the recorded runs in two batches and return what a running consumer received per topic."""
    folder = scratch_folder(spark)
    input_paths = table_paths(data_dir, "stack_states", "sensor_catalog")
    return replay.replay_into(
        displays.TopicDeliveries(spark, f"{folder}/store"), *input_paths, folder
    )


def _replay_as_received(
    spark: SparkSession, data_dir: str, log: type[finals.AppendOnlyLog]
) -> DataFrame:
    return log(spark, scratch_folder(spark)).backfill(
        read_table(spark, data_dir, "broker_messages")
    )


def _replay(
    spark: SparkSession, data_dir: str, view: type[LiveView], source: str, *lookups: str
) -> DataFrame:
    folder = scratch_folder(spark)
    live_view = view(spark, f"{folder}/store", *table_paths(data_dir, *lookups))
    return live_view.run(table_path(data_dir, source), f"{folder}/checkpoint")
