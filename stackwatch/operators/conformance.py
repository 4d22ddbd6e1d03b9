"""Validate message payloads against the JSON Schemas of their topics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.json_schema import broken_rules
from stackwatch.functions.strict_json import allow_duplicate_json_keys
from stackwatch.functions.topics import matches_topic_filter, topic_level
from stackwatch.operators.relational import expand_struct


@dataclass(frozen=True)
class TopicSchema:
    """A JSON Schema for topics that match a wildcard filter, optionally restricted to a given last level."""

    name: str
    schema: Mapping[str, Any]
    topic_filter: str
    last_level: str | None = None

    def governs(self, topic: Column) -> Column:
        matches = matches_topic_filter(topic, self.topic_filter)
        return (
            matches
            if self.last_level is None
            else (F.substring_index(topic, "/", -1) == self.last_level) & matches
        )


def offending_messages(
    messages: DataFrame, schemas: Sequence[TopicSchema]
) -> DataFrame:
    """Return the batch or streaming messages that violate the first schema matching their topic.

    Adds the ``schema_name`` and ``broken_rules`` columns. A payload may be an object or an array.
    Messages on topics without a schema are not validated.
    """
    allow_duplicate_json_keys(messages.sparkSession)

    def validate(topic_schema: TopicSchema) -> Column:
        violations = broken_rules(
            F.col("payload"), topic_schema.schema, or_array=True
        ).alias("broken_rules")
        return F.when(
            topic_schema.governs(F.col("topic")),
            F.struct(F.lit(topic_schema.name).alias("schema_name"), violations),
        )

    return expand_struct(messages, F.coalesce(*map(validate, schemas))).filter(
        F.size("broken_rules") > 0
    )


def count_violations_by_plant(invalid_messages: DataFrame) -> DataFrame:
    """Count ``offending_messages`` per plant, schema, path and rule, with the latest arrival time of each group."""
    plant = topic_level(F.col("topic"), 2).alias("plant")
    return (
        invalid_messages.select(
            plant, "schema_name", "received_at", F.inline("broken_rules")
        )
        .groupBy("plant", "schema_name", "path", "rule")
        .agg(
            F.count("*").alias("n_messages"),
            F.max("received_at").alias("last_received_at"),
        )
    )
