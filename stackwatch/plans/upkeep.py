"""Table maintenance jobs (export, compaction and archiving) that run separately from the jobs writing the tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stackwatch.sources.files import Location, appearing_whole
from stackwatch.sources.store import (
    DatePartitionedTable,
    TableLayout,
    StoredTable,
    read_table_metadata,
    read_saved,
)
from stackwatch.sources.tables import create_small_dataframe
from stackwatch.sources.versions import VersionedFolder


def export_table(
    spark: SparkSession, folder: str, output: str, file_format: str = "parquet"
) -> DataFrame:
    """Export the current snapshot of a saved table to a new folder of plain Parquet, CSV or JSON files."""
    df = read_saved(spark, folder)
    TableLayout(file_format).write(df, str(output), mode="error")
    return df


def compact_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a stored table into a single folder of merged rows that any reader of its file format can load.

    Stop the job that writes the table first. For date-partitioned tables, see ``archive-dates``.
    """
    versions = VersionedFolder(spark, folder)
    table = StoredTable(
        spark, folder, read_table_metadata(versions, versions.require("table")[-1])[0]
    )
    return table.replace(table.read())


def archive_dates(
    spark: SparkSession, folder: str, output: str, before: str
) -> DataFrame:
    """Compact a live table's partitions older than the ISO date ``before`` into plain Parquet, one at a time.

    The stream can keep running. Partitions already in ``output`` are skipped, so an interrupted job can be rerun;
    late-arriving rows for those dates remain only in the live table. Returns the newly archived dates.
    """
    table = DatePartitionedTable(spark, folder)
    archived_dates = []
    if not table.exists():
        raise FileNotFoundError(f"no table laid out by date in {folder}")
    for day in table.dates():
        if (
            day < date.fromisoformat(before)
            and not Location(spark, f"{output}/event_date={day}").exists()
        ):
            with appearing_whole(spark, f"{output}/event_date={day}") as staging_path:
                TableLayout().write(
                    table.read({day}.__contains__).drop("event_date"), staging_path
                )
            archived_dates.append({"event_date": day})
    return create_small_dataframe(spark, archived_dates, "event_date date")
