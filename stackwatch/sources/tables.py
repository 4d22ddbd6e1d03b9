"""Batch and streaming readers for input tables with declared schemas."""

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from stackwatch import schemas
from stackwatch.operators.relational import require_columns
from stackwatch.sources.files import Location, bytes_per_wave
from stackwatch.sources.footers import require_columns_in_files
from stackwatch.sources.store import StoredTable

# In logger exports, the "timestamp" column holds the seconds since the start of the run.
_EXPORT_COLUMN_RENAMES = {"timestamp": "run_time"}
_CATALOG_TABLE_PREFIX = "table:"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table_paths(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, name) for name in names]


def quote_table_name(name: str) -> str:
    """Quote a table name, optionally database-qualified, for use in SQL."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in name.split("."))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard input table from ``<data_dir>/<name>.parquet`` (a file or a directory)."""
    return read_parquet(spark, table_path(data_dir, name), schemas.TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet files or a table saved by an earlier job. Every file must contain all columns in ``schema``."""
    stored_table = StoredTable(spark, path)
    declared_schema = StructType.fromDDL(schema)
    if stored_table.exists():
        return _conform_to_schema(stored_table.read(), declared_schema)
    df = spark.read.schema(declared_schema).parquet(path)
    require_columns_in_files(df, path)
    return df


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed broker messages, repartitioning them if the scan would leave at least half the cores idle."""
    messages_df = read_parquet(spark, path, schemas.BROKER_MESSAGES)
    return (
        repartition_messages(messages_df)
        if has_too_few_partitions(messages_df)
        else messages_df
    )


def has_too_few_partitions(scan_df: DataFrame) -> bool:
    """Return whether a file scan has so few partitions that at least half the cores would be idle."""
    return (
        2 * scan_df.rdd.getNumPartitions()
        <= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_messages(messages_df: DataFrame) -> DataFrame:
    """Repartition messages across all cores. Decoding a message costs far more than shuffling it."""
    return messages_df.repartition(
        messages_df.sparkSession.sparkContext.defaultParallelism, "message_id"
    )


def read_dataset(
    spark: SparkSession, path: str, schema: str | None = None, keep_others: bool = False
) -> DataFrame:
    """Read a training set from a saved table, CSV with a header (a ``.csv`` path), Parquet, or ``table:<name>``.

    Reading a catalog table by name preserves its bucketing, so per-run operations on a published table need no shuffle.

    All declared columns are required. If ``schema`` is omitted, as for feature tables, the stored schema is used.
    With ``keep_others``, undeclared columns are also kept (as strings for CSV). If a file lacks any output column,
    the error names both the file and the column.
    """
    table_name = (
        quote_table_name(path.removeprefix(_CATALOG_TABLE_PREFIX))
        if path.startswith(_CATALOG_TABLE_PREFIX)
        else None
    )
    if not (
        spark.catalog.tableExists(table_name)
        if table_name
        else Location(spark, path).exists()
    ):
        raise FileNotFoundError(f"no dataset at {path}")
    declared_schema = StructType.fromDDL(schema) if schema else None
    if table_name:
        df = spark.table(table_name)
    elif (stored_table := StoredTable(spark, path)).exists():
        df = stored_table.read()
    elif path.rstrip("/").endswith(".csv"):
        df = _read_csv(spark, path, declared_schema)
    else:
        df = _read_exported_parquet(
            spark,
            path,
            declared_schema or StructType(),
            keep_others or not declared_schema,
        )
    if "run_time" not in df.columns:
        df = df.withColumnsRenamed(_EXPORT_COLUMN_RENAMES)
    if declared_schema and keep_others:
        declared_schema = StructType(
            [
                *declared_schema,
                *(
                    field
                    for field in df.schema
                    if field.name not in declared_schema.names
                ),
            ]
        )
    return _conform_to_schema(df, declared_schema) if declared_schema else df


def _read_exported_parquet(
    spark: SparkSession, path: str, declared_schema: StructType, keep_others: bool
) -> DataFrame:
    """Read Parquet files with their stored column names and types.

    Every file must contain the declared columns and, with ``keep_others``, all columns of the merged schema.
    """
    stored_schema = spark.read.parquet(path, mergeSchema=keep_others).schema
    renames = {} if "run_time" in stored_schema.names else _EXPORT_COLUMN_RENAMES
    fields_by_name = {
        renames.get(field.name, field.name): field for field in stored_schema
    }
    selected_fields = [
        field
        for name, field in fields_by_name.items()
        if keep_others or name in declared_schema.names
    ]
    missing_fields = [
        field for field in declared_schema if field.name not in fields_by_name
    ]
    df = spark.read.schema(StructType(selected_fields + missing_fields)).parquet(path)
    require_columns_in_files(df, path)
    return df


def _read_csv(
    spark: SparkSession, path: str, declared_schema: StructType | None
) -> DataFrame:
    """Read CSV, taking the column order from the header and the types from the declared schema."""
    if declared_schema is None:
        raise ValueError(f"reading the CSV dataset {path} needs a schema")
    column_types = {field.name: field.dataType for field in declared_schema}
    fields = [
        StructField(
            name, column_types.get(_EXPORT_COLUMN_RENAMES.get(name, name), StringType())
        )
        for name in spark.read.csv(path, header=True).columns
    ]
    options = {
        "escape": '"',
        "positiveInf": "inf",
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.csv(path, StructType(fields), header=True, **options)


def _conform_to_schema(df: DataFrame, declared_schema: StructType) -> DataFrame:
    require_columns(df, declared_schema.names)
    return df.to(declared_schema)


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet data from a landing directory, a single file, or the current snapshot of a saved table.

    If ``files_per_batch`` is omitted, a backlog is processed in micro-batches of one file split per core.
    """
    stored_table = StoredTable(spark, path)
    if stored_table.exists():
        path = _build_glob(stored_table.paths())
    elif Location(spark, path).is_file():
        path = _build_glob([path])
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_wave(spark)}
    )
    return spark.readStream.schema(schema).options(**rate_limit).parquet(path)


def _build_glob(sibling_paths: list[str]) -> str:
    """Build a glob matching exactly these paths, since a file stream source accepts only a directory or a glob."""
    parent, separator, _ = sibling_paths[0].rpartition("/")
    return (
        parent
        + separator
        + "{"
        + ",".join(path.rpartition("/")[2] for path in sibling_paths)
        + "}"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small amount of driver-side data, such as model coefficients."""
    declared_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(declared_schema)),
        declared_schema,
    )
