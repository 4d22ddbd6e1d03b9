"""Jobs that ingest Parquet files of stack states from loggers with unreliable schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stackwatch import schemas
from stackwatch.sources.footers import (
    FILE_LISTING_SCHEMA,
    inspect_files,
    select_file_listing,
    read_files,
)
from stackwatch.sources.scratch import materialize, releasing_scratch
from stackwatch.sources.store import DatePartitionedTable, TableLayout, save_table
from stackwatch.sources.tables import create_small_dataframe
from stackwatch.streaming.base import start_foreach_batch, stopping

_RECURSIVE_LOOKUP_OPTIONS = {"recursiveFileLookup": True}


@releasing_scratch()
def load_state_deliveries(
    spark: SparkSession, deliveries: str, output: str, strict: bool = False
) -> DataFrame:
    """Load a directory of state files, validating each file's schema so that missing sensors are not read as nulls.

    A file is accepted if it has all state columns with the expected types; otherwise the whole file is rejected. Saves
    the deduplicated accepted rows under ``states``, and each file's path, row count and problems under ``files``. With
    ``strict``, a rejected file fails the job before anything is saved.
    """
    listing = (
        spark.read.format("binaryFile")
        .options(**_RECURSIVE_LOOKUP_OPTIONS)
        .load(deliveries)
    )
    file_results, states = _validate_and_load_files(
        select_file_listing(listing, deliveries), strict
    )
    save_table(states, f"{output}/states")
    return save_table(file_results, f"{output}/files")


def stream_state_deliveries(
    spark: SparkSession,
    deliveries: str,
    output: str,
    checkpoint: str,
    strict: bool = False,
    files_per_batch: int = 1000,
    interval: str = "",
) -> DataFrame:
    """Validate state files as they land, as ``load-state-deliveries`` does, and append to ``states`` and ``files``.

    Both tables are partitioned by load date and deduplicated, so a reloaded state or file appears only once.
    """

    def open_table(name: str, *keys: str) -> DatePartitionedTable:
        return DatePartitionedTable(
            spark,
            f"{output}/{name}",
            TableLayout(partition_by=("event_date",), keys=keys),
        )

    files_table = open_table("files", "path")
    states_table = open_table("states", "run_id", "run_time")

    @releasing_scratch()
    def process_batch(listing: DataFrame, _: int) -> None:
        file_results, accepted_states = _validate_and_load_files(listing, strict)
        states_table.append(accepted_states.withColumn("event_date", F.current_date()))
        files_table.append(file_results.withColumn("event_date", F.current_date()))

    reader = spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA)
    listing_stream = select_file_listing(
        reader.load(
            deliveries, maxFilesPerTrigger=files_per_batch, **_RECURSIVE_LOOKUP_OPTIONS
        ),
        deliveries,
    )
    with stopping(
        lambda: start_foreach_batch(listing_stream, process_batch, checkpoint, interval)
    ) as (query,):
        query.awaitTermination()
    if not files_table.exists():
        process_batch(
            create_small_dataframe(spark, [], listing_stream.schema.toDDL()), -1
        )
    return files_table.read().drop("event_date")


def _validate_and_load_files(
    listing: DataFrame, strict: bool
) -> tuple[DataFrame, DataFrame]:
    """Return per-file validation results and the accepted files' rows. As with any scan, the driver holds the paths."""
    expected_schema = StructType.fromDDL(schemas.STACK_STATES)
    file_results = materialize(
        inspect_files(listing, expected_schema).withColumn(
            "accepted", F.isnull("problems")
        )
    )
    if strict and (
        rejected := file_results.filter("NOT accepted").orderBy("path").first()
    ):
        raise ValueError(
            f"the state file {rejected['path']} is rejected: {rejected['problems']}"
        )
    accepted_paths = (
        file_results.filter("accepted").select("path").toArrow()["path"].to_pylist()
    )
    return (
        file_results,
        read_files(listing.sparkSession, accepted_paths, expected_schema).distinct(),
    )
