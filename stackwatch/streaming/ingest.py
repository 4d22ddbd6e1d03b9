"""Live views that ingest raw broker messages into clean tables."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.functions.times import utc_date
from stackwatch.functions.topics import is_status_topic
from stackwatch.operators.joins import prefilter
from stackwatch.operators.messages import (
    POINT_KEY,
    STATUS_KEY,
    decode,
    quarantined_messages,
    statuses,
    valid_messages,
)
from stackwatch.schemas import ARRIVAL_ORDER
from stackwatch.sources.scratch import cached
from stackwatch.streaming.base import (
    DatePartitionedView,
    DecodedView,
    LiveView,
    date_partitioned_layout,
    read_overlapping_time_ranges,
)


class Quarantine(DatePartitionedView):
    """Stores plant messages that cannot be decoded, with their raw payload and failure reason."""

    table_name = "quarantine"
    time = "received_at"
    layout = date_partitioned_layout("message_id")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return quarantined_messages(decode(stream_df))


class SensorStore(DecodedView):
    """A time-series store, partitioned by event date, that keeps the latest arrival per sensor and timestamp.

    Messages that cannot be decoded are routed to a ``Quarantine`` in the same store.
    """

    table_name = "points"
    layout = date_partitioned_layout(*POINT_KEY, precedence=ARRIVAL_ORDER)

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.quarantine = Quarantine(spark, store)

    def select(self, decoded_df: DataFrame) -> DataFrame:
        is_invalid = F.col("problem").isNotNull()
        quarantine_cols = [
            F.when(is_invalid, F.col(name)).alias(name) for name in ("topic", "payload")
        ]
        point_cols = (
            *POINT_KEY,
            utc_date("event_time").alias("event_date"),
            "cell",
            "unit",
            "value",
            "sequence_id",
        )
        filtered_df = decoded_df.filter(is_invalid | ~is_status_topic(F.col("topic")))
        return filtered_df.select(
            *point_cols, *ARRIVAL_ORDER, "problem", *quarantine_cols
        )

    def absorb(self, batch_df: DataFrame) -> None:
        with cached(batch_df):
            self.table.append(
                batch_df.filter(F.col("problem").isNull()).drop(
                    "problem", "topic", "payload"
                )
            )
            self.quarantine.absorb(quarantined_messages(batch_df))

    def read(self) -> DataFrame:
        return self.table.read().drop("message_id")


class StatusLog(DecodedView, DatePartitionedView):
    """Stores the latest-arriving status per unit and timestamp, including the trip reason, if any."""

    table_name = "statuses"
    time = "event_time"
    layout = date_partitioned_layout(*STATUS_KEY, precedence=ARRIVAL_ORDER)

    def select(self, decoded_df: DataFrame) -> DataFrame:
        return statuses(decoded_df)

    def read(self) -> DataFrame:
        return super().read().drop("message_id")


class DistinctMessages(LiveView):
    """Deduplicates messages, regardless of how often or how late they are redelivered.

    A redelivery has the same event time as the original, so only the matching time ranges of the table are scanned.
    """

    table_name = "messages"
    layout = replace(
        date_partitioned_layout("topic", "payload", "event_time"),
        sort_by=("event_time",),
    )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        event_date = utc_date("event_time").alias("event_date")
        return valid_messages(stream_df).select(
            "topic", "payload", "event_time", "sequence_id", event_date
        )

    def absorb(self, batch_df: DataFrame) -> None:
        if not self.table.exists():
            self.table.append(batch_df.distinct())
            return
        with cached(batch_df.distinct()) as incoming_df:
            stored_df = read_overlapping_time_ranges(
                partial(self.table.read, superseded=True), incoming_df, "event_time"
            )
            candidates_df = prefilter(
                stored_df,
                ["topic", "event_time"],
                incoming_df.select("topic", "event_time"),
            )
            self.table.append(
                incoming_df.join(candidates_df, ["topic", "payload"], "left_anti")
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("event_date")
