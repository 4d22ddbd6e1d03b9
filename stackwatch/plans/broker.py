"""Batch jobs on the broker's message log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.functions.times import utc_date
from stackwatch.operators import conformance
from stackwatch.operators import messages as codec
from stackwatch.operators.commands import route_commands
from stackwatch.operators.monitoring import RECENCY_ORDER, SENSOR_KEY, latest_readings
from stackwatch.operators.verification import count_results_by_fault, verify_faults
from stackwatch.sources.schema_files import read_schema, read_topic_schemas
from stackwatch.sources.scratch import materialize, releasing_scratch
from stackwatch.sources.store import TableLayout, StoredTable, save_report, save_table
from stackwatch.sources.tables import read_messages, read_parquet

_LATEST_READINGS_LAYOUT = TableLayout(keys=SENSOR_KEY, precedence=RECENCY_ORDER)


def publish_state_messages(
    spark: SparkSession, states: str, catalog: str, output: str, plant: str = "plant-A"
) -> DataFrame:
    """Encode recorded stack states as broker messages and save them to a directory that the live views can replay."""
    encoded = codec.encode_states(
        read_parquet(spark, states, schemas.STACK_STATES),
        read_parquet(spark, catalog, schemas.SENSOR_CATALOG),
        plant,
    )
    return save_table(codec.with_delivery_columns(encoded), output).select(
        *encoded.columns
    )


def validate_envelopes(spark: SparkSession, messages: str, output: str) -> DataFrame:
    """Validate nested envelopes. Valid ones are flattened and saved under ``envelopes``, the rest under ``quarantine``."""
    validated = materialize(codec.validate_envelopes(read_messages(spark, messages)))
    is_valid = F.col("is_valid")
    save_table(
        validated.filter(is_valid).drop("is_valid", "problems", "payload"),
        f"{output}/envelopes",
    )
    save_table(
        validated.filter(~is_valid).select("message_id", "payload", "problems"),
        f"{output}/quarantine",
    )
    return validated.drop("payload")


@releasing_scratch()
def validate_with_schema(
    spark: SparkSession, messages: str, schema: str, output: str
) -> DataFrame:
    """Validate nested envelopes against a JSON Schema file and list every violation per message.

    Valid messages are saved under ``valid``, and invalid ones with their ``broken_rules`` under ``quarantine``.
    The schema may use types, enums, bounds, patterns, required and additional fields, items, allOf and $ref.
    """
    validated = materialize(
        codec.check_envelopes(
            read_messages(spark, messages), read_schema(spark, schema)
        )
    )
    is_valid = F.size("broken_rules") == 0
    save_table(validated.filter(is_valid).drop("broken_rules"), f"{output}/valid")
    return save_table(validated.filter(~is_valid), f"{output}/quarantine").select(
        "message_id", F.inline("broken_rules")
    )


def audit_sender_conformance(
    spark: SparkSession, messages: str, index: str, output: str
) -> DataFrame:
    """Report violations of each topic's JSON Schema by plant and rule, with their count and latest occurrence.

    ``index`` is a JSON file that lists objects with a ``name``, a ``schema`` path relative to the index, a wildcard
    ``topic_filter`` and an optional ``last_level``. The first entry that matches a topic applies. Saves the ``report``,
    and the ``offending`` messages with their publisher, raw payload and ``broken_rules``.
    """
    invalid_messages = conformance.offending_messages(
        read_messages(spark, messages), read_topic_schemas(spark, index)
    )
    return save_report(
        conformance.count_violations_by_plant(
            save_table(invalid_messages, f"{output}/offending")
        ),
        f"{output}/report",
    )


def verify_injected_faults(
    spark: SparkSession,
    commands: str,
    messages: str,
    units: str,
    catalog: str,
    output: str,
) -> DataFrame:
    """Verify that each injected fault produced its signature. Saves the ``checks`` and a ``by_fault`` report."""
    routed_commands = route_commands(
        read_parquet(spark, commands, schemas.FAULT_COMMANDS),
        read_parquet(spark, units, schemas.PLANT_UNITS),
        read_parquet(spark, catalog, schemas.FAULT_CATALOG),
    )
    checks = save_table(
        verify_faults(routed_commands, read_messages(spark, messages)),
        f"{output}/checks",
    )
    save_report(count_results_by_fault(checks), f"{output}/by_fault")
    return checks


def merge_delivery(spark: SparkSession, delivery: str, table: str) -> DataFrame:
    """Merge one delivery of landed messages into the stored table of latest sensor values.

    An older reading never overwrites a newer one, so the merge is idempotent and deliveries can arrive in any order.
    """
    latest_table = StoredTable(spark, table, _LATEST_READINGS_LAYOUT)
    latest_table.append(latest_readings(codec.readings(read_messages(spark, delivery))))
    return latest_table.read()


def merge_daily_deliveries(spark: SparkSession, messages: str, table: str) -> DataFrame:
    """Backfill from a message log, merging it as ``merge_delivery`` does, one UTC arrival date at a time.

    The log is decoded once for all days, and only the list of dates is collected to the driver.
    """
    readings = codec.readings(read_messages(spark, messages)).withColumn(
        "day", utc_date("received_at")
    )
    daily_latest = materialize(
        latest_readings(readings, within=["day"]), partition_by=["day"]
    )
    days = daily_latest.agg(F.sort_array(F.collect_set("day"))).collect()[0][0]
    latest_table = StoredTable(spark, table, _LATEST_READINGS_LAYOUT)
    for batch in [daily_latest.filter(F.col("day") == day) for day in days] or [
        daily_latest
    ]:
        latest_table.append(batch.drop("day"))
    return latest_table.read()
