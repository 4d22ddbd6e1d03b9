"""Event-time live views of observation periods and silences (gaps between messages), updated by late data."""

from abc import abstractmethod
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.functions.times import MICROS_PER_SECOND, utc_date
from stackwatch.operators import silences
from stackwatch.operators.joins import lookup_join, prefilter
from stackwatch.operators.messages import readings
from stackwatch.operators.monitoring import (
    PERIOD_KEY,
    deduplicate_deliveries,
    assign_periods,
    period_signatures,
    period_statistics,
)
from stackwatch.schemas import UNIT_KEY
from stackwatch.sources.scratch import cached, materialize, releasing_scratch
from stackwatch.sources.store import TableLayout
from stackwatch.streaming.base import (
    DatePartitionedView,
    DecodedView,
    date_partitioned_layout,
    read_overlapping_time_ranges,
)


class _PeriodView(DatePartitionedView):
    """Recomputes only the periods affected by a batch, using a compact log of their readings."""

    time = "window_start"

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        log_layout = TableLayout(partition_by=("event_date",), sort_by=(self.time,))
        self._log = self.stored_table(f"{self.table_name}_readings", log_layout)

    @abstractmethod
    def summarize(self, readings_df: DataFrame) -> DataFrame:
        """Aggregate all deduplicated readings of the affected periods into one row per layout key."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return assign_periods(readings(stream_df)).withColumn(
            "event_date", utc_date("window_start")
        )

    def absorb(self, batch_df: DataFrame) -> None:
        with cached(deduplicate_deliveries(batch_df)) as incoming_df:
            readings_df, keys = incoming_df, list(self.layout.keys)
            if self._log.exists():
                log_df = read_overlapping_time_ranges(
                    self._log.read, incoming_df, "window_start"
                )
                affected_keys_df = incoming_df.select(*keys).distinct()
                existing_df = prefilter(log_df, keys, affected_keys_df).join(
                    affected_keys_df, keys, "left_semi"
                )
                readings_df = deduplicate_deliveries(
                    incoming_df.unionByName(existing_df)
                )
            super().absorb(self.summarize(readings_df))
            self._log.append(incoming_df)


class PeriodStatistics(_PeriodView):
    """Maintains the count, last value and peak per sensor and four-second observation period."""

    table_name = "period_statistics"
    layout = date_partitioned_layout(*PERIOD_KEY)

    def summarize(self, readings_df: DataFrame) -> DataFrame:
        return period_statistics(readings_df)


class PeriodSignatures(_PeriodView):
    """Maintains the matching fault signatures per unit and observation period. A late reading can retract a match."""

    table_name = "period_signatures"
    layout = date_partitioned_layout(*UNIT_KEY, "window_start")

    def summarize(self, readings_df: DataFrame) -> DataFrame:
        return period_signatures(period_statistics(readings_df))

    def read(self) -> DataFrame:
        return self.table.read().select(
            *UNIT_KEY, self.time, F.explode("faults").alias("fault")
        )


class Dropouts(DecodedView):
    """Tracks intervals in which a unit sent no messages for longer than the observation period.

    Each unit's ongoing silence is stored separately and is the only state needed for in-order messages. Ended
    silences are partitioned by end date. A late message reloads ended silences only for its own unit.
    """

    table_name = "ongoing_silences"
    layout = TableLayout(keys=UNIT_KEY)

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self._ended = self.stored_table(
            "silences", date_partitioned_layout(*silences.SILENCE_KEY)
        )

    def select(self, decoded_df: DataFrame) -> DataFrame:
        return decoded_df.filter(F.col("problem").isNull()).select(
            *UNIT_KEY, "event_time"
        )

    @releasing_scratch()
    def absorb(self, batch_df: DataFrame) -> None:
        with cached(silences.get_activity_bounds(batch_df)) as activity_df:
            existing_df = None
            if self.table.exists():
                if activity_df.isEmpty():
                    return
                existing_df = self.within_reach(activity_df)
            upserts_df = materialize(
                silences.compute_silence_upserts(activity_df, existing_df)
            )
            is_ongoing = F.col("until") == silences.OPEN_END_MICROS
        self._ended.upsert(
            upserts_df.filter(~is_ongoing).withColumn(
                "event_date", utc_date(F.timestamp_micros("until"))
            )
        )
        self.table.upsert(upserts_df.filter(is_ongoing))

    def read(self) -> DataFrame:
        return silences.dropouts(self.ending_from(0))

    def ongoing(self) -> DataFrame:
        """Return the ongoing dropouts without scanning the ended ones."""
        return silences.dropouts(self.table.read())

    def within_reach(self, activity_df: DataFrame) -> DataFrame:
        """Return the ongoing silences, plus those that ended after their unit's earliest event in ``activity_df``."""
        ongoing_df = self.table.read()
        first_activity_df = activity_df.groupBy(*UNIT_KEY).agg(
            F.min("at").alias("first")
        )
        last_seen_df = ongoing_df.select(*UNIT_KEY, F.col("since").alias("heard"))
        late_units_df = materialize(
            first_activity_df.join(last_seen_df, list(UNIT_KEY)).filter("first < heard")
        )
        min_micros, max_micros = late_units_df.agg(
            F.min("first"), F.max("heard")
        ).first()
        if min_micros is None:
            return ongoing_df

        def filter_to_late_units(df: DataFrame) -> DataFrame:
            in_range_df = df.filter(F.col("until").between(min_micros, max_micros))
            return lookup_join(
                in_range_df, late_units_df, UNIT_KEY, spread_by=["until"]
            ).filter("until > first AND until <= heard")

        ended_df = self._ended.read(
            lambda day: _micros_to_date(min_micros)
            <= day
            <= _micros_to_date(max_micros),
            narrowed=filter_to_late_units,
        )
        return ongoing_df.unionByName(ended_df.select(*ongoing_df.columns))

    def ending_from(self, min_end_micros: int) -> DataFrame:
        """Return the stored silences that end at or after ``min_end_micros`` (Unix time in microseconds).

        Each batch writes ongoing silences last. An ended silence that extends past the start of its unit's ongoing
        silence therefore belongs to an incomplete batch and is excluded.
        """
        ongoing_df = self.table.read()
        min_end_date = _micros_to_date(min_end_micros)
        ended_df = self._ended.read(lambda day: day >= min_end_date).filter(
            F.col("until") >= min_end_micros
        )
        ended_df = lookup_join(
            ended_df,
            ongoing_df.select(*UNIT_KEY, F.col("since").alias("heard")),
            UNIT_KEY,
            spread_by=["until"],
        )
        return ongoing_df.unionByName(
            ended_df.filter("until <= heard").select(*ongoing_df.columns)
        )


def _micros_to_date(micros: int) -> date:
    return datetime.fromtimestamp(micros // MICROS_PER_SECOND, UTC).date()
