"""Tables stored as plain Parquet, CSV or JSON files, with support for replace, append and upsert."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stackwatch.operators.relational import keep_last
from stackwatch.sources.files import Location, file_writer
from stackwatch.sources.versions import Version, VersionedFolder

# These options let padded and empty strings, quotes, nulls and microseconds round-trip unchanged.
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS},
    "json": {"ignoreNullFields": False, **_TIMESTAMP_OPTIONS},
}
_READ_OPTIONS = {
    **_WRITE_OPTIONS,
    "csv": {**_WRITE_OPTIONS["csv"], "multiLine": True, "nullValue": "\0"},
}

_MAX_VERSIONS = 8


@dataclass(frozen=True)
class TableLayout:
    """Storage configuration for a table.

    If ``keys`` is set, the table is deduplicated to one row per key: the row with the highest ``precedence``
    values, or the last one written if ``precedence`` is empty. Keys must not be null. ``sort_by`` sorts each
    file, so that filters on those columns can skip most of it.
    """

    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    precedence: Sequence[str] = ()
    sort_by: Sequence[str] = ()

    def __post_init__(self):
        if self.file_format not in _WRITE_OPTIONS:
            raise ValueError(
                f"unknown format {self.file_format!r}; use one of {sorted(_WRITE_OPTIONS)}"
            )

    def write(self, df: DataFrame, path: str, mode: str = "append") -> None:
        if self.sort_by:
            df = df.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = (
            file_writer(df)
            .format(self.file_format)
            .options(**_WRITE_OPTIONS[self.file_format])
        )
        writer.partitionBy(*self.partition_by).mode(mode).save(path)

    def describe(self, df: DataFrame) -> dict:
        """Return the layout and schema metadata saved with the data, so that readers need only the table path."""
        return {"layout": asdict(self), "schema": df.schema.jsonValue()}

    def winners(self, df: DataFrame) -> DataFrame:
        if not self.keys:
            raise ValueError("only a table with keys can be upserted")
        return keep_last(df, self.keys, self.precedence) if self.precedence else df


class StoredTable:
    """A versioned table for results or bounded state. Changes are written as deltas and compacted at eight versions."""

    def __init__(
        self, spark: SparkSession, folder: str, layout: TableLayout = TableLayout()
    ):
        self.spark = spark
        self.layout = layout
        self._versions = VersionedFolder(spark, folder)

    def exists(self) -> bool:
        return bool(self._versions.current())

    def paths(self) -> list[str]:
        """Return the current data directories, for use by external tools. There is only one after ``replace``."""
        return [version.path for version in self._versions.require("table")]

    def read(self) -> DataFrame:
        return self._read(self._versions.require("table"))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the data read back from storage."""
        return self._read(
            [
                self._versions.replace(
                    self.layout.describe(df), partial(self.layout.write, df)
                )
            ]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. For a keyed table, keys must be unique within ``df``."""
        self._versions.add(self.layout.describe(df), partial(self.layout.write, df))
        if len(versions := self._versions.current()) >= _MAX_VERSIONS:
            self.replace(self._read(versions))

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones. This operation is idempotent."""
        self.append(self.layout.winners(df))

    def _read(self, versions: list[Version]) -> DataFrame:
        layout, schema = read_table_metadata(self._versions, versions[-1])
        reader = self.spark.read.format(layout.file_format).options(
            **_READ_OPTIONS[layout.file_format]
        )
        df = _merge_versions(
            [reader.schema(schema).load(version.path) for version in versions], layout
        )
        return df if df.columns == schema.names else df.select(*schema.names)


class DatePartitionedTable:
    """An append-only Parquet table partitioned by ``event_date``, for data that grows over time.

    Rows are tagged with a write ID and become visible once that write is committed. Keys are deduplicated on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: TableLayout = TableLayout(partition_by=("event_date",)),
    ):
        self.spark = spark
        self.folder = str(folder)
        self.layout = layout
        self._seals = VersionedFolder(spark, f"{folder}/_writes")

    def exists(self) -> bool:
        return bool(self._seals.current())

    def dates(self) -> list[date]:
        partition_dirs = Location(self.spark, self.folder).subfolders("event_date=*")
        return sorted(
            date.fromisoformat(name.partition("=")[2]) for name in partition_dirs
        )

    def append(self, df: DataFrame) -> None:
        """Append rows. Keys must be unique within ``df`` unless the layout defines ``precedence``."""
        write_id = self._seals.next_number()
        if not write_id and StoredTable(self.spark, self.folder).exists():
            raise ValueError(
                f"{self.folder} holds a table of another kind; replay its source into a new store"
            )
        self.layout.write(
            df.withColumn("_write", F.lit(write_id).cast("long")), self.folder
        )
        self._seals.commit(0, write_id, self.layout.describe(df), None)

    def upsert(self, df: DataFrame) -> None:
        self.append(self.layout.winners(df))

    def read(
        self,
        date_filter: Callable[[date], bool] | None = None,
        superseded: bool = False,
        narrowed: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the partitions that match ``date_filter`` (all by default). Files in pruned partitions are not listed.

        ``narrowed`` may filter out entire keys, which excludes them from the deduplication shuffle.
        """
        latest_commit = self._seals.require("table")[-1]
        layout, schema = read_table_metadata(self._seals, latest_commit)
        storage_schema = StructType(list(schema)).add("_write", "long")
        paths = [
            f"{self.folder}/event_date={day}"
            for day in filter(date_filter, self.dates())
        ]
        reader = self.spark.read.schema(storage_schema).option("basePath", self.folder)
        df = (
            reader.parquet(*paths)
            if paths
            else self.spark.createDataFrame([], storage_schema).limit(0)
        )
        df = narrowed(df.filter(F.col("_write") <= latest_commit.last)).select(
            *storage_schema.names
        )
        if layout.keys and not superseded:
            df = keep_last(df, layout.keys, layout.precedence or ["_write"])
        return df.select(*schema.names)


def read_table_metadata(
    versions: VersionedFolder, version: Version
) -> tuple[TableLayout, StructType]:
    metadata = versions.description(version)
    return TableLayout(**metadata["layout"]), StructType.fromJson(metadata["schema"])


def _merge_versions(version_dfs: list[DataFrame], layout: TableLayout) -> DataFrame:
    """Merge a table's versions, ordered oldest first, into its current rows."""
    if len(version_dfs) == 1 or not layout.keys:
        return reduce(DataFrame.unionByName, version_dfs)
    if layout.precedence:
        return keep_last(
            reduce(DataFrame.unionByName, version_dfs), layout.keys, layout.precedence
        )
    # The base version covers the most writes, so filter it with an anti join rather than aggregating it.
    base_df, *delta_dfs = version_dfs
    versioned_deltas = [
        df.withColumn("_version", F.lit(index)) for index, df in enumerate(delta_dfs)
    ]
    changes_df = keep_last(
        reduce(DataFrame.unionByName, versioned_deltas), layout.keys, ["_version"]
    ).drop("_version")
    return base_df.join(changes_df, list(layout.keys), "left_anti").unionByName(
        changes_df
    )


def save_table(df: DataFrame, folder: str, file_format: str = "parquet") -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return the data read back from storage."""
    return StoredTable(df.sparkSession, folder, TableLayout(file_format)).replace(df)


def save_report(df: DataFrame, folder: str) -> DataFrame:
    """Save a result table as JSON Lines and return the data read back from storage."""
    return save_table(df, folder, "json")


def read_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current rows of any table or report saved by this library."""
    partitioned_table = DatePartitionedTable(spark, folder)
    return (
        partitioned_table if partitioned_table.exists() else StoredTable(spark, folder)
    ).read()
