"""The combined plant monitoring job, which decodes each message once and updates all of its tables."""

from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackwatch import schemas
from stackwatch.concurrency import in_parallel
from stackwatch.functions.topics import is_status_topic, topic_level
from stackwatch.operators import monitoring
from stackwatch.operators.messages import decode
from stackwatch.operators.monitoring import SENSOR_KEY
from stackwatch.operators.relational import keep_last, union_all
from stackwatch.schemas import ARRIVAL_ORDER, LIVE_SENSORS, UNIT_KEY
from stackwatch.sources.scratch import cached
from stackwatch.sources.store import TableLayout, StoredTable, save_table
from stackwatch.sources.tables import read_parquet, create_small_dataframe
from stackwatch.streaming.base import read_source_stream, start_foreach_batch
from stackwatch.streaming.ingest import SensorStore, StatusLog
from stackwatch.streaming.periods import Dropouts
from stackwatch.streaming.safety import ActiveFaults

_MESSAGE_COUNT_COLUMNS = ("n_messages", "n_readings", "n_status_messages")


class MonitorComponentError(RuntimeError):
    """Raised when a plant monitor component fails, which stops the other components."""

    def __init__(self, part: str, cause: Exception):
        super().__init__(f"part '{part}' failed: {cause}")
        self.part = part


class PlantMonitor:
    """Maintains the stores, dashboards and active faults for all plants in ``output``, along with their checkpoints.

    Every component is idempotent, so a batch interrupted between components is simply reprocessed on restart.
    """

    def __init__(self, spark: SparkSession, output: str, units: str, catalog: str):
        self.spark = spark
        self.output = output
        self._units = units
        self.sensors = SensorStore(spark, output)
        self.statuses = StatusLog(spark, output)
        self.dropouts = Dropouts(spark, output)
        self.faults = ActiveFaults(spark, output, units, catalog)
        self.dashboard = StoredTable(spark, f"{output}/unit_dashboard")
        self.cells = StoredTable(spark, f"{output}/cell_health")
        self._last_readings = StoredTable(
            spark,
            f"{output}/last_readings",
            TableLayout(keys=SENSOR_KEY, precedence=ARRIVAL_ORDER),
        )
        self._traffic = StoredTable(spark, f"{output}/traffic")
        self._failure: MonitorComponentError | None = None

    def run(
        self,
        messages: str,
        commands: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> None:
        """Stream files from both source directories, triggering every ``interval`` or until they are drained."""
        self._failure, checkpoint_root = None, f"{self.output}/checkpoints"
        decoded_df = decode(
            read_source_stream(
                self.spark, messages, schemas.BROKER_MESSAGES, files_per_batch, interval
            )
        )
        commands_df = read_source_stream(
            self.spark, commands, schemas.FAULT_COMMANDS, files_per_batch, interval
        )
        if interval:
            self._create_missing_tables()
        queries: dict[str, StreamingQuery] = {}
        try:
            queries["messages"] = start_foreach_batch(
                decoded_df, self.absorb, f"{checkpoint_root}/messages", interval
            )
            queries["active faults"] = self.faults.start(
                commands_df, f"{checkpoint_root}/commands", interval
            )
            self._await(queries)
        finally:
            for query in queries.values():
                query.stop()
        self._create_missing_tables()

    def absorb(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Update all message-derived tables with one micro-batch of decoded messages."""
        # Payloads dominate batch size and only the quarantine needs them, so null out valid ones before caching.
        decoded_df = decoded_df.withColumn(
            "payload", F.when(F.col("problem").isNotNull(), F.col("payload"))
        )
        decoded_df = decoded_df.drop("publisher")
        views = {
            "sensor store": self.sensors,
            "status log": self.statuses,
            "silences": self.dropouts,
        }
        tasks = {
            name: partial(view.absorb, view.select(decoded_df))
            for name, view in views.items()
        }
        tasks |= {
            "displays": partial(self._show, decoded_df),
            "traffic": partial(self._count, decoded_df, batch_id),
        }
        with cached(decoded_df):
            in_parallel(
                self.spark, [partial(self._attempt, *task) for task in tasks.items()]
            )

    def overview(self) -> DataFrame:
        """Return one row of current counts per plant. Safe to call from any process while the job runs."""
        statuses_df = self.statuses.read().select(*UNIT_KEY, "event_time", "is_tripped")
        dashboard_df = self.dashboard.read()
        dfs_by_metric = {
            "n_quarantined": self.sensors.quarantine.read().select(
                topic_level(F.col("topic"), 2).alias("plant")
            ),
            "n_points": self.sensors.read(),
            "n_units": dashboard_df,
            "running_units": dashboard_df.filter("is_running"),
            "faulty_units": dashboard_df.filter("is_fault"),
            "error_cells": self.cells.read().filter(F.col("band") == "error"),
            "tripped_units": keep_last(statuses_df, UNIT_KEY, ["event_time"]).filter(
                "is_tripped"
            ),
            "silent_units": self.dropouts.ongoing(),
            "active_faults": self.faults.read(),
        }
        count_dfs = [
            df.groupBy("plant").agg(F.count("*").alias(metric))
            for metric, df in dfs_by_metric.items()
        ]
        return _aggregate_plant_totals(
            [self._traffic.read(), *count_dfs],
            [*_MESSAGE_COUNT_COLUMNS, *dfs_by_metric],
        )

    def _show(self, decoded_df: DataFrame) -> None:
        live_readings_df = decoded_df.filter(
            _is_reading() & F.col("sensor").isin(*LIVE_SENSORS)
        )
        self._last_readings.upsert(
            live_readings_df.select(*SENSOR_KEY, "value", *ARRIVAL_ORDER)
        )
        units_df = read_parquet(self.spark, self._units, schemas.PLANT_UNITS)
        last_values_df = monitoring.last_received_values(self._last_readings.read())
        self.dashboard.replace(monitoring.unit_dashboard(last_values_df, units_df))
        self.cells.replace(monitoring.cell_health(last_values_df, units_df))

    def _count(self, decoded_df: DataFrame, batch_id: int) -> None:
        """Update the message totals, storing the batch ID so that a replayed batch is not double-counted."""
        existing_dfs = [self._traffic.read()] if self._traffic.exists() else []
        if (
            existing_dfs
            and not existing_dfs[0].filter(F.col("batch_id") >= batch_id).isEmpty()
        ):
            return
        batch_counts_df = decoded_df.groupBy("plant").agg(
            F.count("*").alias("n_messages"),
            F.count_if(_is_reading()).alias("n_readings"),
            F.count_if(F.col("problem").isNull() & ~_is_reading()).alias(
                "n_status_messages"
            ),
            F.max("received_at").alias("last_received_at"),
        )
        totals_df = _aggregate_plant_totals(
            [*existing_dfs, batch_counts_df], list(_MESSAGE_COUNT_COLUMNS)
        )
        self._traffic.replace(
            totals_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )

    def _create_missing_tables(self) -> None:
        """Create any missing tables as empty so that readers can query them before data arrives."""
        views = (self.sensors, self.sensors.quarantine, self.statuses, self.dropouts)
        if not all(
            table.exists()
            for table in (self._traffic, self.cells, *(view.table for view in views))
        ):
            self.absorb(
                decode(create_small_dataframe(self.spark, [], schemas.BROKER_MESSAGES)),
                batch_id=-1,
            )
        if not self.faults.table.exists():
            empty_commands_df = create_small_dataframe(
                self.spark, [], schemas.FAULT_COMMANDS
            )
            self._attempt(
                "active faults", partial(self.faults.absorb, empty_commands_df)
            )

    def _attempt(self, part: str, work: Callable[[], None]) -> None:
        """Run ``work`` and record the first failure, since a streaming query propagates only the error message."""
        try:
            work()
        except Exception as error:
            self._failure = self._failure or MonitorComponentError(part, error)
            raise self._failure from error

    def _await(self, queries: dict[str, StreamingQuery]) -> None:
        active_queries = dict(queries)
        while active_queries:
            for name, query in list(active_queries.items()):
                try:
                    if query.awaitTermination(1):
                        del active_queries[name]
                except StreamingQueryException as error:
                    raise self._failure or MonitorComponentError(name, error) from error


def run_plant_monitoring(
    spark: SparkSession,
    messages: str,
    commands: str,
    units: str,
    catalog: str,
    output: str,
    files_per_batch: int = 0,
    interval: str = "",
) -> DataFrame:
    """Maintain the sensor store, status log, quarantine, dashboards, silences and active faults for all plants.

    With an ``interval`` such as '10 seconds', the job runs continuously. Otherwise it stops once both sources are
    drained and saves the per-plant ``overview``. Restarting with the same output resumes from the checkpoints.
    """
    monitor = PlantMonitor(spark, output, units, catalog)
    monitor.run(messages, commands, files_per_batch, interval)
    return save_table(monitor.overview(), f"{output}/overview")


def plant_overview(spark: SparkSession, output: str) -> DataFrame:
    """Return the current counts per plant from the monitoring job's output, even while the job is running."""
    return PlantMonitor(spark, output, units="", catalog="").overview()


def _is_reading() -> Column:
    return F.col("problem").isNull() & ~is_status_topic(F.col("topic"))


def _aggregate_plant_totals(
    tables: list[DataFrame], count_cols: list[str]
) -> DataFrame:
    sum_exprs = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    return (
        union_all(tables)
        .groupBy("plant")
        .agg(*sum_exprs, F.max("last_received_at").alias("last_received_at"))
    )
