"""Convert between broker messages and Kafka records, whose key is the broker topic and whose value is the payload.

These functions only map columns. Spark's Kafka connector reads and writes the records.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PARTITION_BITS = 16


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert the records of a single Kafka topic to a message log that any live view can consume."""
    return records_df.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "message_id"
        ),
        F.col("timestamp").alias("received_at"),
        F.lit(None).cast("string").alias("publisher"),
        F.col("key").cast("string").alias("topic"),
        F.col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to records for Spark's Kafka sink, keyed by topic to preserve per-sensor ordering."""
    return messages_df.select(
        F.col("topic").cast("binary").alias("key"),
        F.col("payload").cast("binary").alias("value"),
    )
