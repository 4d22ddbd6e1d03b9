"""Publish a training set under a stable table name and paths, for consumers that do not use this library.

Each publication is fully written as a new *release* before it becomes visible: the catalog table is then pointed at
it, and its export folders are swapped in. The previous exports move back to their own release, so nothing is deleted.
"""

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.operators.relational import row_key
from stackwatch.operators.series import Series
from stackwatch.sources.files import Location, file_writer
from stackwatch.sources.store import TableLayout
from stackwatch.sources.tables import (
    quote_table_name,
    read_dataset,
    create_small_dataframe,
)
from stackwatch.sources.versions import VersionedFolder

_BUCKETS_PROPERTY = "stackwatch.buckets"
# Marker file that records each export folder's release. Readers ignore files with a leading underscore.
_RELEASE_COLUMN = "_release"


def publish_training_table(
    spark: SparkSession,
    dataset: str,
    table: str,
    output: str,
    formats: str = "parquet,csv",
    labelled: bool = False,
    buckets: int = 0,
) -> DataFrame:
    """Publish a run-to-failure or ``labelled`` dataset as a catalog table and as plain files in ``<output>/<format>``.

    The table is bucketed by run and sorted by time, so per-run operations need no shuffle. Republishing replaces
    the rows under the same name and paths. Returns the path and row count of each destination.
    """
    runs = read_dataset(
        spark, dataset, schemas.LABELLED_RUNS if labelled else schemas.FAILURE_RUNS
    )
    return publish(runs, table, output, formats.replace(",", " ").split(), buckets)


def publish(
    runs: DataFrame,
    table: str,
    output: str,
    formats: Sequence[str] = ("parquet", "csv"),
    buckets: int = 0,
) -> DataFrame:
    """Deduplicate and publish a training set. Refuses to overwrite a table or folder that it did not publish.

    The first publication fixes the schema and the number of ``buckets``, which defaults to the shuffle partition count.
    """
    spark = runs.sparkSession
    layouts = [TableLayout(file_format) for file_format in dict.fromkeys(formats)]
    name = quote_table_name(table)
    buckets = (
        _get_published_bucket_count(runs, name)
        or buckets
        or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    folders = {
        layout.file_format: f"{output}/{layout.file_format}" for layout in layouts
    }
    for folder in folders.values():
        if (
            Location(spark, folder).exists()
            and not Location(spark, f"{folder}/{_RELEASE_COLUMN}").exists()
        ):
            raise ValueError(
                f"{folder} holds something other than an earlier publication"
            )

    def read_release(release: str) -> DataFrame:
        return spark.read.schema(runs.schema).parquet(f"{release}/table")

    def write_release(release: str) -> None:
        _write_buckets(runs, f"{release}/table", buckets)
        for layout in layouts:
            layout.write(read_release(release), f"{release}/{layout.file_format}")
            Location(
                spark, f"{release}/{layout.file_format}/{_RELEASE_COLUMN}"
            ).create_text(release.rpartition("/")[2])

    release = (
        VersionedFolder(spark, f"{output}/releases")
        .replace({"table": table}, write_release)
        .path
    )
    _set_table_location(runs, name, f"{release}/table", buckets)
    for file_format, folder in folders.items():
        if (marker := Location(spark, f"{folder}/{_RELEASE_COLUMN}")).exists():
            Location(spark, folder).move_to(
                f"{output}/releases/{marker.read_text()}/{file_format}"
            )
        Location(spark, f"{release}/{file_format}").move_to(folder)
    n_rows = read_release(release).count()
    destinations = {"table": table, **folders}
    report = [
        {"outlet": destination, "path": path, "n_rows": n_rows}
        for destination, path in destinations.items()
    ]
    return create_small_dataframe(
        spark, report, "outlet string, path string, n_rows bigint"
    )


def _get_published_bucket_count(runs: DataFrame, name: str) -> int | None:
    spark = runs.sparkSession
    if not spark.catalog.tableExists(name):
        return None
    properties = {
        row["key"]: row["value"]
        for row in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    }
    if _BUCKETS_PROPERTY not in properties or spark.table(name).dtypes != runs.dtypes:
        raise ValueError(
            f"the table {name} is no earlier publication of such rows; choose another name"
        )
    return int(properties[_BUCKETS_PROPERTY])


def _write_buckets(runs: DataFrame, path: str, buckets: int) -> None:
    """Write each bucket as one file from one task. Runs too long for a single task add one file per slice."""
    spark, (run_col, time_col) = runs.sparkSession, row_key(runs)
    sliced_df = Series.of(runs, [run_col], [time_col], drop_copies=True).sliced("_task")
    partition_id = F.pmod(
        F.hash(run_col).cast("long") + F.col("_task"), F.lit(buckets)
    ).cast("int")
    deduped_df = (
        sliced_df.withColumn("_task", partition_id)
        .repartitionById(buckets, "_task")
        .distinct()
        .drop("_task")
    )
    # Spark only supports bucketed writes to a table. The table is external, so dropping it keeps the files.
    temp_table = f"stackwatch_{uuid.uuid4().hex}"
    file_writer(deduped_df).bucketBy(buckets, run_col).sortBy(
        run_col, time_col
    ).saveAsTable(temp_table, "parquet", path=_to_absolute_path(spark, path))
    spark.sql(f"DROP TABLE {temp_table}")


def _set_table_location(runs: DataFrame, name: str, path: str, buckets: int) -> None:
    """Create or repoint the table in a single catalog operation, so readers never see a partial table."""
    spark, (run_col, time_col) = runs.sparkSession, row_key(runs)
    location = _to_absolute_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        spark.catalog.refreshTable(name)
        return
    columns = ", ".join(f"`{column}` {dtype}" for column, dtype in runs.dtypes)
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({run_col}) SORTED BY ({run_col}, {time_col}) "
        f"INTO {buckets} BUCKETS LOCATION '{location}' TBLPROPERTIES ('{_BUCKETS_PROPERTY}' = '{buckets}')"
    )


def _to_absolute_path(spark: SparkSession, path: str) -> str:
    """Return an absolute URI, since the catalog resolves relative paths against its warehouse directory."""
    return unquote(Location(spark, path).uri)
