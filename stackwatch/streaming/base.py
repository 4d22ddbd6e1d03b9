"""Base classes and shared helpers for live views."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from datetime import date
from functools import reduce
from operator import or_
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stackwatch import schemas
from stackwatch.functions.times import utc_date
from stackwatch.operators.messages import decode
from stackwatch.sources.footers import require_columns_in_stream
from stackwatch.sources.store import DatePartitionedTable, TableLayout, StoredTable
from stackwatch.sources.tables import (
    has_too_few_partitions,
    read_parquet,
    read_stream,
    create_small_dataframe,
    repartition_messages,
)

_NUM_TIME_BUCKETS = 32


class LiveView(ABC):
    """A streaming job and the table it maintains under ``store``.

    Live views have no watermark because late messages must never be dropped. Spark's state store holds only
    state bounded by the number of units, topics or runs; data that grows over time is kept in stored tables.
    Batch writes are idempotent, so a view can be stopped at any point and restarted.
    """

    schema: ClassVar[str] = schemas.BROKER_MESSAGES
    table_name: ClassVar[str]
    layout: ClassVar[TableLayout]

    def __init__(self, spark: SparkSession, store: str):
        self.spark = spark
        self.store = store
        self.table = self.stored_table(self.table_name, self.layout)

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming transformation. Aggregations emit only the rows updated by each micro-batch."""

    def absorb(self, batch_df: DataFrame) -> None:
        """Upsert one micro-batch of ``transform`` output into the store."""
        self.table.upsert(batch_df)

    def read(self) -> DataFrame:
        """Return the view as of the last completed batch. Safe to call from any process while the stream runs."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query on any stream with the view's input schema, triggered every ``interval`` or until drained."""
        return start_foreach_batch(
            self.transform(stream_df),
            lambda batch_df, _: self.absorb(batch_df),
            checkpoint,
            interval,
        )

    def run(
        self,
        source: str,
        checkpoint: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> DataFrame:
        """Stream Parquet files from ``source`` and return the view when the query terminates."""
        stream_df = read_source_stream(
            self.spark, source, self.schema, files_per_batch, interval
        )
        self.start(stream_df, checkpoint, interval).awaitTermination()
        return self.result()

    def result(self) -> DataFrame:
        """Return the view after its query has stopped, creating an empty table if no data ever arrived."""
        if not self.table.exists():
            self.absorb(
                self.transform(create_small_dataframe(self.spark, [], self.schema))
            )
        return self.read()

    def stored_table(
        self, name: str, layout: TableLayout = TableLayout()
    ) -> StoredTable | DatePartitionedTable:
        table_cls = (
            DatePartitionedTable if "event_date" in layout.partition_by else StoredTable
        )
        return table_cls(self.spark, f"{self.store}/{name}", layout)


class DatePartitionedView(LiveView):
    """A view that grows over time, partitioned by an ``event_date`` derived from the column named by ``time``."""

    time: ClassVar[str]

    def absorb(self, batch_df: DataFrame) -> None:
        self.table.upsert(batch_df.withColumn("event_date", utc_date(self.time)))

    def read(self) -> DataFrame:
        return self.table.read().drop("event_date")


class DecodedView(LiveView):
    """A view with a row-wise transform of decoded messages, so that multiple views can share one decoding step."""

    @abstractmethod
    def select(self, decoded_df: DataFrame) -> DataFrame:
        """Select the rows and columns that ``absorb`` needs from a batch or stream of decoded messages."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return self.select(decode(stream_df))


def read_source_stream(
    spark: SparkSession,
    source: str,
    schema: str,
    files_per_batch: int | None,
    interval: str | None,
    repartition: bool = True,
) -> DataFrame:
    """Read the Parquet files in ``source`` as a stream. A file with a missing column raises an error naming it.

    Messages are repartitioned across all cores if the source has few files so far. Disable ``repartition`` if
    many files are expected.
    """
    if interval and StoredTable(spark, source).exists():
        raise ValueError(
            f"a stream would miss later writes to the saved table {source}; follow a landing folder"
        )
    stream_df = read_stream(spark, source, schema, files_per_batch)
    existing_df = read_parquet(spark, source, schema)
    if interval:
        stream_df = require_columns_in_stream(stream_df, source)
    needs_repartition = (
        repartition
        and schema == schemas.BROKER_MESSAGES
        and has_too_few_partitions(existing_df)
    )
    return repartition_messages(stream_df) if needs_repartition else stream_df


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID, every ``interval`` or until the stream is drained."""
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return (
        writer.trigger(**_trigger_options(interval)).foreachBatch(process_batch).start()
    )


@contextmanager
def stopping(*starts: Callable[[], StreamingQuery]) -> Iterator[list[StreamingQuery]]:
    """Start streaming queries and stop them all when the context exits, including on error."""
    with ExitStack() as exit_stack:
        queries = []
        for start_query in starts:
            queries.append(start_query())
            exit_stack.callback(queries[-1].stop)
        yield queries


def start_appending(
    rows: DataFrame, folder: str, checkpoint: str, interval: str | None, **options: str
) -> StreamingQuery:
    """Append a stream to a Parquet directory. The file sink's metadata log gives readers each row exactly once."""
    writer = rows.writeStream.format("parquet").options(
        checkpointLocation=checkpoint, **options
    )
    return writer.trigger(**_trigger_options(interval)).start(folder)


def _trigger_options(interval: str | None) -> dict:
    return {"processingTime": interval} if interval else {"availableNow": True}


def date_partitioned_layout(*keys: str, precedence: Sequence[str] = ()) -> TableLayout:
    """Return the layout of a keyed table partitioned by ``event_date``. The keys must determine the date."""
    return TableLayout(
        partition_by=("event_date",), keys=(*keys, "event_date"), precedence=precedence
    )


def read_overlapping_time_ranges(
    read_fn: Callable[[Callable[[date], bool]], DataFrame],
    batch_df: DataFrame,
    time_col: str,
) -> DataFrame:
    """Read the rows of a date-partitioned table, sorted by ``time_col``, that overlap a batch's time ranges.

    ``read_fn`` reads the partitions matching a date predicate. The batch's time span is split into a fixed number
    of buckets, and only the batch's min-to-max range within each bucket is read, so a message that is hours late
    does not force a scan of the hours in between. Valid event times span fewer than 50,000 dates, which bounds
    the data collected to the driver.
    """
    micros = F.unix_micros(time_col)
    dates, min_micros, max_micros = batch_df.agg(
        F.collect_set(utc_date(time_col)), F.min(micros), F.max(micros)
    ).collect()[0]
    stored_df = read_fn(set(dates).__contains__)
    if not dates:
        return stored_df.limit(0)
    bucket = F.floor(
        (micros - min_micros) / ((max_micros - min_micros) // _NUM_TIME_BUCKETS + 1)
    )
    bucket_bounds = batch_df.groupBy(bucket).agg(F.min(micros), F.max(micros)).collect()
    range_filters = [
        F.col(time_col).between(*[F.timestamp_micros(F.lit(bound)) for bound in bounds])
        for _, *bounds in bucket_bounds
    ]
    return stored_df.filter(
        F.col("event_date").isin(dates) & reduce(or_, range_filters)
    )
