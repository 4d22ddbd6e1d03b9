"""Append-only streams of actionable alarms and alerts, whose results are never revised.

Live views accept arbitrarily late messages and correct their results from stored history. These logs instead wait
a bounded time, keep only that time range in Spark's state store, and append each result exactly once. Files must land
in the order in which their messages were received.
"""

import math
import time
import warnings
from abc import ABC, abstractmethod
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackwatch.functions.rules import (
    OBSERVATION_SECONDS,
    fault_signatures,
    is_current_spike,
    matching_condition_names,
)
from stackwatch.functions.times import MICROS_PER_SECOND, add_seconds, seconds_between
from stackwatch.operators.messages import message_fingerprint, readings, valid_messages
from stackwatch.schemas import (
    ARRIVAL_ORDER,
    BROKER_MESSAGES,
    LIVE_SENSORS,
    UNIT_KEY,
    WHOLE_PLANT,
)
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import releasing_scratch, scratch_folder
from stackwatch.sources.tables import read_parquet
from stackwatch.streaming.base import read_source_stream, start_appending, stopping
from stackwatch.streaming.clock import ArrivalClock

ALLOWANCE, LANDING_DELAY = 10.0, 5.0

_MERGE_LOCAL_SESSIONS_SETTING = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)
# Every row in a batch passes through the state store, so backfills limit the rows per core in each batch.
_BACKFILL_ROWS_PER_FILE = 200_000
_MIN_BACKFILL_BATCHES = 3
_UNTIMELY_SCHEMA = f"{BROKER_MESSAGES}, event_time timestamp"


class AppendOnlyLog(ABC):
    """A streaming job that appends to plain Parquet tables under ``output``. ``tables`` maps names to schemas."""

    tables: ClassVar[dict[str, str]]

    def __init__(
        self, spark: SparkSession, output: str, landing_delay: float, patience: float
    ):
        """``patience`` is the maximum number of seconds a result can remain pending after the last message."""
        if landing_delay < 0:
            raise ValueError("the landing delay must not be negative")
        self.spark, self.output = spark, output
        self._landing_delay = landing_delay
        self._patience = patience

    @abstractmethod
    def transform(self, messages_df: DataFrame, clock: ArrivalClock) -> list[DataFrame]:
        """Return one streaming DataFrame per table. The first is the main log and the only stateful one."""

    def read(self, table_name: str = "") -> DataFrame:
        """Read one of ``tables`` (the main log by default) as of the last completed batch."""
        table_name = table_name or next(iter(self.tables))
        return self.spark.read.schema(self.tables[table_name]).parquet(
            f"{self.output}/{table_name}"
        )

    def run(
        self,
        source: str,
        checkpoint: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
        ended: bool = False,
    ) -> DataFrame:
        """Stream Parquet files from ``source`` and return the log when the query terminates.

        With an ``interval``, the job runs continuously and uses wall-clock time to advance the watermark while idle.
        Otherwise it stops once the source is drained and leaves pending results for the next run. Set ``ended`` to
        flush them when no more input will arrive.
        """
        if interval and ended:
            raise ValueError("traffic that has ended cannot be followed at an interval")
        messages_df = read_source_stream(
            self.spark, source, BROKER_MESSAGES, files_per_batch, interval
        )
        clock = ArrivalClock(messages_df, f"{checkpoint}/clock", self._landing_delay)
        start_fns = [
            partial(
                start_appending,
                df,
                f"{self.output}/{table_name}",
                f"{checkpoint}/{table_name}",
                interval,
            )
            for table_name, df in zip(
                self.tables, self.transform(messages_df, clock), strict=True
            )
        ]
        self._require_own_output(checkpoint)
        with ThreadPoolExecutor(1) as pool, stopping(*start_fns) as queries:
            if interval:
                heartbeat_future, last_checked_batch_id = (
                    pool.submit(clock.keep_time, queries[0]),
                    -1,
                )
                while not (
                    heartbeat_future.done()
                    or any(query.awaitTermination(1) for query in queries)
                ):
                    last_checked_batch_id = _warn_on_late_rows(
                        queries[0], last_checked_batch_id
                    )
                if heartbeat_future.done():
                    heartbeat_future.result()
            else:
                for query in queries:
                    query.awaitTermination()
                _warn_on_late_rows(queries[0], -1)
        if ended and (last_arrival := self._last_arrival(source)) is not None:
            clock.tick(last_arrival + self._patience + self._landing_delay + 2)
            start_fns[0]().awaitTermination()
        return self.read()

    @releasing_scratch()
    def backfill(self, messages_df: DataFrame) -> DataFrame:
        """Backfill a new output by replaying historical messages through the job. The input may be in any order."""
        scratch_dir = scratch_folder(self.spark)
        n_cores = self.spark.sparkContext.defaultParallelism
        n_files = max(
            _MIN_BACKFILL_BATCHES * n_cores,
            math.ceil(messages_df.count() / _BACKFILL_ROWS_PER_FILE),
        )
        messages_df.repartitionByRange(n_files, *ARRIVAL_ORDER).write.parquet(
            landing_dir := f"{scratch_dir}/landing"
        )
        # The file source reads in modification-time order, and file names sort in range-partition order.
        for mtime, file_name in enumerate(
            sorted(Location(self.spark, landing_dir).files("part-*")), int(time.time())
        ):
            Location(self.spark, f"{landing_dir}/{file_name}").set_modified(
                mtime - n_files
            )
        return self.run(
            landing_dir,
            f"{scratch_dir}/checkpoint",
            files_per_batch=n_cores,
            ended=True,
        )

    def _last_arrival(self, source: str) -> int | None:
        return (
            read_parquet(self.spark, source, BROKER_MESSAGES)
            .agg(F.max(F.unix_seconds("received_at")))
            .first()[0]
        )

    def _require_own_output(self, checkpoint: str) -> None:
        """Reject a new checkpoint for existing output, as Spark would skip its first batches as already committed."""
        for table_name in self.tables:
            has_batches = Location(
                self.spark, f"{self.output}/{table_name}/_spark_metadata"
            ).files("[0-9]*")
            if (
                has_batches
                and not Location(self.spark, f"{checkpoint}/{table_name}").exists()
            ):
                raise ValueError(
                    f"{self.output}/{table_name} was written with another checkpoint folder"
                )


class OutageAlarms(AppendOnlyLog):
    """Emits one alarm as soon as a unit, plant or the fleet has sent no valid message for over ``silence`` seconds.

    Each alarm includes the subject's last arrival time and its message count since the previous alarm.
    """

    tables = {
        "alarms": "scope string, subject string, last_heard_at timestamp, alarm_at timestamp, n_messages bigint"
    }

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        silence: float = OBSERVATION_SECONDS,
        landing_delay: float = LANDING_DELAY,
    ):
        if silence <= 0:
            raise ValueError("a silence must last longer than no time")
        super().__init__(spark, output, landing_delay, patience=silence)
        self._silence = silence

    def transform(self, messages_df: DataFrame, clock: ArrivalClock) -> list[DataFrame]:
        # The fleet key receives every message. Merge sessions within each partition before the shuffle to limit skew.
        self.spark.conf.set(_MERGE_LOCAL_SESSIONS_SETTING, "true")
        unit_id = F.when(F.col("el") != WHOLE_PLANT, F.concat_ws("/", *UNIT_KEY))
        subject_by_scope = F.create_map(
            F.lit("unit"),
            unit_id,
            F.lit("plant"),
            F.col("plant"),
            F.lit("fleet"),
            F.lit("*"),
        )
        activity_df = valid_messages(messages_df).select(
            F.explode(subject_by_scope).alias("scope", "subject"), "received_at"
        )
        sessions_df = (
            clock.watermarked(activity_df.filter("subject IS NOT NULL"), "received_at")
            .groupBy(
                "scope",
                "subject",
                F.session_window("received_at", _format_duration(self._silence)),
            )
            .agg(
                F.max("received_at").alias("last_heard_at"),
                F.count("*").alias("n_messages"),
            )
        )
        alarm_at = add_seconds("last_heard_at", self._silence).alias("alarm_at")
        return [
            sessions_df.select(
                "scope", "subject", "last_heard_at", alarm_at, "n_messages"
            )
        ]


class _TimelyLog(AppendOnlyLog):
    """A log of messages that arrive within ``allowance`` seconds before or after their event time.

    All other messages are routed to the ``untimely`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        allowance: float = ALLOWANCE,
        landing_delay: float = LANDING_DELAY,
    ):
        if allowance < 0:
            raise ValueError("the allowance must not be negative")
        super().__init__(
            spark, output, landing_delay, patience=2 * allowance + OBSERVATION_SECONDS
        )
        self._allowance = allowance

    def sort_out(
        self, decoded_df: DataFrame, *columns: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split messages into timely (``columns``, ``event_time`` and ``fingerprint``) and raw untimely rows."""
        is_timely = (
            F.abs(seconds_between("event_time", "received_at")) <= self._allowance
        )
        timely_df = decoded_df.filter(is_timely).select(
            *columns, "event_time", message_fingerprint().alias("fingerprint")
        )
        untimely_df = decoded_df.filter(~is_timely).select(
            *ARRIVAL_ORDER, "publisher", "topic", "payload", "event_time"
        )
        return timely_df, untimely_df


class TimelyMessages(_TimelyLog):
    """Deduplicates timely readings and statuses, keeping only a few seconds of state to detect redeliveries.

    Messages that arrive over ``allowance`` seconds from their event time go to ``untimely`` without deduplication.
    """

    tables = {
        "messages": "topic string, payload string, event_time timestamp, sequence_id bigint",
        "untimely": _UNTIMELY_SCHEMA,
    }

    def transform(self, messages_df: DataFrame, clock: ArrivalClock) -> list[DataFrame]:
        timely_df, untimely_df = self.sort_out(
            valid_messages(messages_df), "topic", "payload", "sequence_id"
        )
        # Replayed runs start at the Unix epoch, which Spark's initial watermark would treat as late.
        clamped_df = timely_df.withColumn(
            "at", F.greatest("event_time", F.timestamp_micros(F.lit(1)))
        )
        deduplicated_df = clock.watermarked(
            clamped_df, "at", self._allowance
        ).dropDuplicatesWithinWatermark(["fingerprint"])
        return [deduplicated_df.drop("fingerprint", "at"), untimely_df]


class FaultAlerts(_TimelyLog):
    """Emits the fault signatures for each unit and observation period once no timely reading can change them.

    Readings that arrive over ``allowance`` seconds from their event time go to ``untimely``. The rest are
    deduplicated, keeping the first delivery.
    """

    tables = {
        "alerts": "plant string, el string, window_start timestamp, fault string, n_readings bigint",
        "untimely": _UNTIMELY_SCHEMA,
    }

    def transform(self, messages_df: DataFrame, clock: ArrivalClock) -> list[DataFrame]:
        timely_df, untimely_df = self.sort_out(
            readings(messages_df), *UNIT_KEY, "sensor", "value", *ARRIVAL_ORDER
        )
        timely_df = clock.watermarked(timely_df, "event_time", self._allowance)
        # Arrival order breaks event-time ties (latest wins), so keep the first delivery rather than an arbitrary one,
        # as ``dropDuplicates`` would. Redeliveries share a window, and their state is evicted when it closes.
        ordered_reading = F.struct(
            F.unix_micros("event_time").alias("at"), *ARRIVAL_ORDER, "value"
        )
        period_window = F.window("event_time", _format_duration(OBSERVATION_SECONDS))
        deduplicated_df = timely_df.groupBy(
            period_window, *UNIT_KEY, "sensor", "fingerprint"
        ).agg(F.min(ordered_reading).alias("reading"))

        def sensor_reading(sensor: str) -> Column:
            return F.when(F.col("sensor") == sensor, F.col("reading"))

        periods_df = deduplicated_df.groupBy("window", *UNIT_KEY).agg(
            F.count("*").alias("n_readings"),
            F.max(sensor_reading("stack_current")["value"]).alias("peak_current"),
            *[
                F.max(sensor_reading(sensor))["value"].alias(sensor)
                for sensor in LIVE_SENSORS
            ],
        )
        fault = F.explode(
            matching_condition_names(
                fault_signatures(is_current_spike(F.col("peak_current")))
            )
        ).alias("fault")
        return [
            periods_df.select(
                *UNIT_KEY,
                F.col("window.start").alias("window_start"),
                fault,
                "n_readings",
            ),
            untimely_df,
        ]


def _format_duration(seconds: float) -> str:
    return f"{int(seconds * MICROS_PER_SECOND)} microseconds"


def _warn_on_late_rows(query: StreamingQuery, last_checked_batch_id: int) -> int:
    """Warn about batches with rows dropped by the watermark, and return the ID of the last batch checked."""
    for progress in query.recentProgress:
        if progress.batchId > last_checked_batch_id and progress.numInputRows:
            last_checked_batch_id = progress.batchId
            if any(op.numRowsDroppedByWatermark for op in progress.stateOperators):
                warnings.warn(
                    f"messages of batch {last_checked_batch_id} landed too late to count; raise the landing delay"
                )
    return last_checked_batch_id
