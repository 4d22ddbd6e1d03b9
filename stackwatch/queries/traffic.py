"""Queries on logged broker traffic and fault commands."""

import json
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from stackwatch.operators import alignment, broker_audit, commands
from stackwatch.operators.messages import prefilter_by_keywords, readings, status_log
from stackwatch.operators.signature_quality import evaluate_signatures
from stackwatch.plans import broker, datasets
from stackwatch.schemas import WHOLE_PLANT
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import scratch_folder
from stackwatch.sources.tables import (
    read_messages,
    read_table,
    read_tables,
    table_path,
    table_paths,
)

# Envelope schema for a site that accepts only OK-quality readings within its instruments' range.
STRICT_ENVELOPE_SCHEMA = {
    "type": "object",
    "required": ["ts", "stack_id", "sensor_id", "metrics"],
    "additionalProperties": False,
    "properties": {
        **dict.fromkeys(("ts", "site_id", "stack_id", "sensor_id"), {"type": "string"}),
        "metrics": {
            "type": "object",
            "required": ["value", "unit"],
            "properties": {
                "value": {"type": "number", "minimum": -45, "maximum": 314},
                "unit": {"type": "string"},
            },
        },
        "quality": {
            "type": "object",
            "required": ["status", "seq"],
            "properties": {"status": {"enum": ["OK"]}, "seq": {"type": "integer"}},
        },
    },
}


def align_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sensor messages into wide rows, forward-filling each sensor's last known value."""
    return alignment.align_readings(readings(_read_broker_messages(spark, data_dir)))


def attach_plant_irradiance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each unit's stack current to the last known irradiance from its assigned plant sensor."""
    filtered_df = prefilter_by_keywords(
        _read_broker_messages(spark, data_dir), "stack_current", WHOLE_PLANT
    )
    return alignment.attach_irradiance(
        readings(filtered_df), read_table(spark, data_dir, "plant_units")
    )


def match_fault_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every timestamp at which a unit's last known values match a fault signature."""
    return alignment.match_signatures(readings(_read_broker_messages(spark, data_dir)))


def reconcile_trip_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each unit's first reported trip with the first violation in its readings."""
    messages_df = _read_broker_messages(spark, data_dir)
    return alignment.reconcile_trips(
        alignment.align_readings(readings(messages_df)), status_log(messages_df)
    )


def route_fault_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each command into one row per targeted unit and fault."""
    return commands.route_commands(
        *read_tables(spark, data_dir, "fault_commands", "plant_units", "fault_catalog")
    )


def ignored_fault_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the commands that match no registered unit or no known fault, with the reason."""
    return commands.ignored_commands(
        *read_tables(spark, data_dir, "fault_commands", "plant_units", "fault_catalog")
    )


def fault_active_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each fault was commanded on each unit."""
    return commands.fault_intervals(route_fault_commands(spark, data_dir))


def label_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the aligned readings of registered units with the fault commanded at the time."""
    intervals_df = fault_active_intervals(spark, data_dir)
    units_df = read_table(spark, data_dir, "plant_units")
    return alignment.label_readings(
        readings(_read_broker_messages(spark, data_dir)), intervals_df, units_df
    )


def build_live_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the traffic of registered units into runs that end in a trip, with one row per second."""
    input_paths = table_paths(
        data_dir, "broker_messages", "fault_commands", "plant_units", "fault_catalog"
    )
    return datasets.build_live_training_set(spark, *input_paths, scratch_folder(spark))


def evaluate_fault_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each signature's hits, misses, false alarms and detection delay against the commanded faults."""
    intervals_df = fault_active_intervals(spark, data_dir)
    units_df = read_table(spark, data_dir, "plant_units")
    return evaluate_signatures(
        readings(_read_broker_messages(spark, data_dir)), intervals_df, units_df
    )


def verify_injected_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each injected fault produced its signature within four seconds."""
    input_paths = table_paths(
        data_dir, "fault_commands", "broker_messages", "plant_units", "fault_catalog"
    )
    return broker.verify_injected_faults(spark, *input_paths, scratch_folder(spark))


def publish_state_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert recorded stack states into sensor and status messages in the broker's format."""
    input_paths = table_paths(data_dir, "stack_states", "sensor_catalog")
    return broker.publish_state_messages(spark, *input_paths, scratch_folder(spark))


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate nested sensor envelopes, flattening valid ones and reporting errors for the rest."""
    return broker.validate_envelopes(
        spark, table_path(data_dir, "broker_messages"), scratch_folder(spark)
    )


def validate_with_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each envelope against a strict JSON Schema and return every violation."""
    scratch_dir = scratch_folder(spark)
    Location(spark, f"{scratch_dir}/schema.json").create_text(
        json.dumps(STRICT_ENVELOPE_SCHEMA)
    )
    return broker.validate_with_schema(
        spark,
        table_path(data_dir, "broker_messages"),
        f"{scratch_dir}/schema.json",
        scratch_dir,
    )


def audit_sender_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and recency of reading and status schema violations per plant and rule."""
    scratch_dir = scratch_folder(spark)
    for schema_file in (
        resources.files("stackwatch.queries") / "sender_schemas"
    ).iterdir():
        Location(spark, f"{scratch_dir}/{schema_file.name}").create(
            schema_file.read_bytes()
        )
    messages_path = table_path(data_dir, "broker_messages")
    return broker.audit_sender_conformance(
        spark, messages_path, f"{scratch_dir}/index.json", scratch_dir
    )


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each day's messages into the table of latest sensor values and return the table."""
    return broker.merge_daily_deliveries(
        spark, table_path(data_dir, "broker_messages"), scratch_folder(spark)
    )


def sensor_history_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of all stack currents and tank pressures in arrival order."""
    return broker_audit.history_by_suffix(
        _read_broker_messages(spark, data_dir), ("stack/current", "tank/pressure")
    )


def subscribed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages delivered to a client subscribed to all unit status and irradiance topics."""
    topic_filters = ("electrolyser/+/+/status", "electrolyser/+/irradiance/#")
    return broker_audit.filter_by_topic(
        read_table(spark, data_dir, "broker_messages"), topic_filters
    )


def audit_topic_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose publisher had no write grant on the topic."""
    return broker_audit.find_unauthorized_messages(
        *read_tables(spark, data_dir, "broker_messages", "topic_grants")
    )


def audit_topic_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed sensor series and whether each uses its expected topic."""
    return broker_audit.topic_layout(
        _read_broker_messages(spark, data_dir),
        read_table(spark, data_dir, "sensor_catalog"),
    )


def subscription_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the traffic volume that each wildcard subscription receives."""
    return broker_audit.subscription_traffic(
        *read_tables(spark, data_dir, "broker_messages", "topic_grants")
    )


def message_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redeliveries, out-of-order arrivals, lost messages and sender restarts per topic."""
    return broker_audit.audit_deliveries(_read_broker_messages(spark, data_dir))


def _read_broker_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, table_path(data_dir, "broker_messages"))
