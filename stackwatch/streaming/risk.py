"""Score live broker messages with a saved failure model.

Sensor values are forward-filled with no time limit, so a late reading can change any number of rows, and a new
row can depend on readings of any age. To avoid rescanning history in every micro-batch, time is bucketed into
periods, and each sensor's last reading is stored per period and per day. These last readings determine which periods
a batch can affect and the initial values of those periods. Only the affected periods are reread and rescored.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.concurrency import in_parallel
from stackwatch.functions.labels import raises_alarm
from stackwatch.functions.times import period_start, add_seconds, utc_date
from stackwatch.models.saved import SavedModel
from stackwatch.operators.alignment import last_known_inputs, live_measurements
from stackwatch.operators.joins import lookup_join
from stackwatch.operators.messages import POINT_KEY, readings
from stackwatch.operators.monitoring import RECENCY_ORDER, SENSOR_KEY
from stackwatch.schemas import (
    ARRIVAL_ORDER,
    MEASUREMENTS,
    UNIT_KEY,
    UNIT_SENSORS,
    WHOLE_PLANT,
)
from stackwatch.sources.scratch import materialize, releasing_scratch
from stackwatch.sources.store import TableLayout
from stackwatch.sources.tables import read_parquet
from stackwatch.streaming.base import (
    DatePartitionedView,
    date_partitioned_layout,
    read_overlapping_time_ranges,
)
from stackwatch.streaming.safety import load_pinned_model

# Shorter periods mean fewer rows to rescore, but more period-end readings to scan. Must divide a day evenly.
_PERIOD_SECONDS = 120
_UNIT_PERIOD_KEY = [*UNIT_KEY, "period"]


class FailureRisk(DatePartitionedView):
    """Predicted failure probability per registered unit and timestamp, updated when late readings arrive.

    ``units`` and ``model`` are paths. The model is copied into the store on first start, and restarts use that copy.
    """

    table_name = "failure_risk"
    time = "event_time"
    layout = date_partitioned_layout("el", "event_time")

    def __init__(self, spark: SparkSession, store: str, units: str, model: str):
        super().__init__(spark, store)
        self._units, self._model_path = units, model
        self._model: SavedModel | None = None
        self._log = self.stored_table(
            "risk_readings",
            TableLayout(partition_by=("event_date",), sort_by=("period",)),
        )
        self._period_ends = self.stored_table(
            "risk_period_ends",
            date_partitioned_layout(*SENSOR_KEY, "period", precedence=RECENCY_ORDER),
        )
        daily_layout = TableLayout(
            keys=(*SENSOR_KEY, "event_date"), precedence=RECENCY_ORDER
        )
        self._day_ends = self.stored_table("risk_day_ends", daily_layout)

    def transform(self, stream: DataFrame) -> DataFrame:
        self._model = load_pinned_model(self.spark, self._model_path, self.store)
        inputs_df = readings(stream).filter(
            F.col("sensor").isin(*UNIT_SENSORS) | (F.col("el") == WHOLE_PLANT)
        )
        return inputs_df.select(
            *POINT_KEY,
            "value",
            *ARRIVAL_ORDER,
            _period_column(),
            utc_date("event_time").alias("event_date")
        )

    @releasing_scratch()
    def absorb(self, batch: DataFrame) -> None:
        batch_df = materialize(batch)
        units_df = read_parquet(self.spark, self._units, schemas.PLANT_UNITS)
        writers = (self._log.append, self._period_ends.upsert, self._day_ends.upsert)
        in_parallel(self.spark, [partial(write, batch_df) for write in writers])
        min_date = batch_df.agg(F.min("event_date")).first()[0]
        is_incremental = min_date is not None and self.table.exists()
        measurements_df = (
            self._revised_rows(batch_df, min_date, units_df)
            if is_incremental
            else live_measurements(batch_df, units_df)
        )
        scored_df = self._model.score(
            measurements_df.select("el", "event_time", "plant", *MEASUREMENTS)
        )
        super().absorb(scored_df.withColumn("alarm", raises_alarm()))

    def _revised_rows(
        self, batch_df: DataFrame, min_date: date, units_df: DataFrame
    ) -> DataFrame:
        """Recompute the measurements for every timestamp in the periods that ``batch_df`` can affect."""
        last_readings_df = materialize(self._closing_readings(batch_df, min_date))
        affected_df = materialize(
            _find_affected_periods(batch_df, last_readings_df, units_df)
        )
        source_keys_df = affected_df.withColumn(
            "el", F.explode(F.array("el", F.lit(WHOLE_PLANT)))
        ).distinct()
        history_df = read_overlapping_time_ranges(
            self._log.read, affected_df, "period"
        ).join(source_keys_df, _UNIT_PERIOD_KEY, "left_semi")
        measurements_df = live_measurements(
            materialize(history_df.unionByName(last_readings_df)), units_df
        )
        return measurements_df.select("*", _period_column()).join(
            affected_df, _UNIT_PERIOD_KEY, "left_semi"
        )

    def _closing_readings(self, batch_df: DataFrame, min_date: date) -> DataFrame:
        """Return each sensor's last reading per period from its plant's earliest date in the batch, and per day before that.

        Units share only their plant's irradiance, so a late reading cannot affect another plant.
        """
        min_dates_df = materialize(
            batch_df.groupBy("plant").agg(F.min("event_date").alias("first_date"))
        )

        def filter_by_plant_date(condition: str, df: DataFrame) -> DataFrame:
            joined_df = lookup_join(
                df, min_dates_df, ["plant"], spread_by=["el", "period"]
            )
            return joined_df.filter(condition).select(*df.columns)

        recent_df = self._period_ends.read(
            min_date.__le__,
            narrowed=partial(filter_by_plant_date, "event_date >= first_date"),
        )
        return recent_df.unionByName(
            filter_by_plant_date("event_date < first_date", self._day_ends.read())
        )


def _period_column() -> Column:
    return period_start("event_time", _PERIOD_SECONDS).alias("period")


def _find_affected_periods(
    batch_df: DataFrame, last_readings_df: DataFrame, units_df: DataFrame
) -> DataFrame:
    """Return the periods in which a unit has rows and a new reading either falls or may be forward-filled.

    A sensor is flagged as dirty from the start of a period with a new reading until just after the start of its next
    period with only old readings. The flags are then forward-filled to the units in the same way as sensor values.
    """
    sensor_period_key = [*SENSOR_KEY, "period"]
    updated_df = batch_df.select(
        *sensor_period_key, F.lit(True).alias("touched")
    ).distinct()
    start_flag = F.struct(
        F.col("period").alias("event_time"), F.col("touched").alias("value")
    )
    after_start_flag = F.struct(
        add_seconds("period", 1).alias("event_time"),
        F.col("touched").isNotNull().alias("value"),
    )
    flags_df = last_readings_df.join(updated_df, sensor_period_key, "left")
    flags_df = flags_df.select(
        *SENSOR_KEY, *ARRIVAL_ORDER, F.inline(F.array(start_flag, after_start_flag))
    )
    dirty_df = last_known_inputs(flags_df, units_df).filter(
        F.greatest(*UNIT_SENSORS, "irradiance")
    )
    return (
        dirty_df.select(*UNIT_KEY, "event_time", _period_column())
        .filter("event_time = period")
        .select(*_UNIT_PERIOD_KEY)
    )
