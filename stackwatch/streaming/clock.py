"""An arrival-time clock that keeps the watermark advancing while the source is idle.

Spark closes a window only when a later row advances the watermark past it, so no window would close in a full outage.
The clock therefore emits *ticks*: heartbeat rows asserting that everything received up to that time has been read.
A tick is written only after the query has caught up, so a stopped job's backlog is never mistaken for an outage.
"""

import math
import time
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackwatch.functions.times import MICROS_PER_SECOND, add_seconds
from stackwatch.operators.relational import union_all
from stackwatch.sources.files import Location


class ArrivalClock:
    """Tracks the latest timestamp among ``received_at`` in ``messages`` and the heartbeats in ``folder``.

    A message may land up to ``landing_delay`` seconds after it was received, and be out of order by the same amount.
    """

    def __init__(self, messages: DataFrame, folder: str, landing_delay: float):
        self._spark = messages.sparkSession
        self._folder = folder
        self._landing_delay = landing_delay
        Location(self._spark, folder).make_folder()
        heartbeats_df = self._spark.readStream.text(folder).select(
            F.timestamp_micros(F.col("value").cast("long"))
        )
        self._times = messages.select("received_at").union(heartbeats_df)

    def watermarked(
        self, df: DataFrame, time_col: str, allowance: float = 0.0
    ) -> DataFrame:
        """Add a watermark that drops no row whose ``time_col`` is within ``allowance`` seconds of its arrival time.

        Every message advances the watermark, even if it produces no row, but sender clock skew cannot push it too far.
        """
        clock_df = self._times.select(
            add_seconds("received_at", allowance).alias(time_col)
        )
        # The extra millisecond keeps a message in the next batch whose timestamp ties with the latest in this one.
        watermark_delay = f"{math.ceil(1000 * (2 * allowance + self._landing_delay)) + 1} milliseconds"
        combined_df = union_all(
            [df.withColumn("_is_row", F.lit(True)), clock_df]
        ).withWatermark(time_col, watermark_delay)
        # Spark pushes filters below a watermark but not below observe(), so it blocks predicate pushdown here.
        return (
            combined_df.observe("clock", F.count("_is_row").alias("n_rows"))
            .filter("_is_row")
            .drop("_is_row")
        )

    def tick(self, unix_seconds: float) -> None:
        """Write a heartbeat asserting that all messages that landed by ``unix_seconds`` have been read."""
        file_name = uuid.uuid4().hex
        temp_file = Location(self._spark, f"{self._folder}/_{file_name}")
        temp_file.create_text(str(int(unix_seconds * MICROS_PER_SECOND)))
        temp_file.move_to(f"{self._folder}/{file_name}")

    def keep_time(self, query: StreamingQuery) -> None:
        """Until the query stops, emit wall-clock heartbeats whenever it has caught up and may still hold state."""
        while query.isActive:
            query.processAllAvailable()
            state_operators = (
                query.lastProgress.stateOperators if query.lastProgress else []
            )
            if query.isActive and (
                not state_operators or any(op.numRowsTotal for op in state_operators)
            ):
                self.tick(time.time())
