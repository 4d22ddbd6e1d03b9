"""Live views of trips, commanded faults and model warnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.functions.measurements import measurements_from_state
from stackwatch.functions.rules import SafetyLimits
from stackwatch.functions.times import utc_date
from stackwatch.models.saved import SavedModel, holds_model, load_model
from stackwatch.operators.commands import ignored_commands, route_commands
from stackwatch.operators.lead_time import run_warnings
from stackwatch.operators.trips import run_status
from stackwatch.sources.store import TableLayout
from stackwatch.sources.tables import read_parquet
from stackwatch.streaming.base import LiveView, date_partitioned_layout


class TripLatch(LiveView):
    """The latched safety status of every run. A late-arriving state can move the trip time earlier."""

    schema = schemas.STACK_STATES
    table_name = "run_status"
    layout = TableLayout(keys=("run_id",))

    def __init__(
        self, spark: SparkSession, store: str, limits: SafetyLimits = SafetyLimits()
    ):
        super().__init__(spark, store)
        self._limits = limits

    def transform(self, stream: DataFrame) -> DataFrame:
        return run_status(stream, self._limits)


class ActiveFaults(LiveView):
    """The faults currently commanded on each unit. Unroutable commands are written to ``ignored``.

    The latest command per unit and fault is retained even if it cleared the fault, so that an older,
    late-arriving command cannot reactivate it. ``units`` and ``catalog`` are paths.
    """

    schema = schemas.FAULT_COMMANDS
    table_name = "active_faults"
    layout = TableLayout()

    def __init__(self, spark: SparkSession, store: str, units: str, catalog: str):
        super().__init__(spark, store)
        self.ignored = self.stored_table(
            "ignored_commands", date_partitioned_layout("command_id")
        )
        latest_command_layout = TableLayout(
            keys=("el", "fault"), precedence=schemas.COMMAND_ARRIVAL_ORDER
        )
        self._last = self.stored_table("last_commands", latest_command_layout)
        self._units, self._catalog = units, catalog

    def transform(self, stream: DataFrame) -> DataFrame:
        return stream

    def absorb(self, batch: DataFrame) -> None:
        units_df = read_parquet(self.spark, self._units, schemas.PLANT_UNITS)
        catalog_df = read_parquet(self.spark, self._catalog, schemas.FAULT_CATALOG)
        self.ignored.upsert(
            ignored_commands(batch, units_df, catalog_df).withColumn(
                "event_date", utc_date("received_at")
            )
        )
        self._last.upsert(route_commands(batch, units_df, catalog_df))
        active_df = self._last.read().filter("active")
        set_at = F.col("received_at").alias("set_at")
        self.table.replace(
            active_df.select("el", "fault", "plant", "severity", set_at, "command_id")
        )


class ModelWarnings(LiveView):
    """A saved model's scores to date for each run, and the lead time from its first alarm to the trip.

    ``model`` is a path. The model is copied into the store on first start, and restarts use that copy, so
    retraining cannot mix two models' scores in one view.
    """

    schema = schemas.STACK_STATES
    table_name = "run_warnings"
    layout = TableLayout(keys=("run_id",))

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        model: str,
        limits: SafetyLimits = SafetyLimits(),
    ):
        super().__init__(spark, store)
        self._model, self._limits = model, limits

    def transform(self, stream: DataFrame) -> DataFrame:
        scored_df = load_pinned_model(self.spark, self._model, self.store).score(
            stream.withColumns(measurements_from_state())
        )
        return run_warnings(scored_df, limits=self._limits)


def load_pinned_model(spark: SparkSession, path: str, store: str) -> SavedModel:
    """Load a view's pinned model, copying it from ``path`` on first use. All its features must be measurement columns."""
    pinned_path = f"{store}/model"
    if holds_model(spark, pinned_path):
        return load_model(spark, pinned_path)
    model = load_model(spark, path)
    if missing_features := [
        name for name in model.features if name not in schemas.MEASUREMENTS
    ]:
        raise ValueError(
            f"a live view has only the measurements, but the model needs inputs such as {missing_features[0]}"
        )
    model.save(spark, pinned_path)
    return model
