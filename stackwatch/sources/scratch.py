"""Intermediate tables, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stackwatch.sources.files import ManagedFolder, file_writer

# Directories created inside the innermost ``releasing_scratch`` block, or None outside of one.
_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch folders", default=None
)


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, with Spark's own checkpoints enabled in it.

    Only a single-machine session may leave the setting out. It then gets a new folder under
    ``hadoop.tmp.dir`` on its default file system, which goes when the application ends.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root, _ = _create_folder(
            spark, spark._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def _create_folder(spark: SparkSession, parent: str) -> tuple[str, ManagedFolder]:
    path = f"{parent}/stackwatch-{uuid.uuid4().hex}"
    folder = ManagedFolder(spark, path)
    folder.remove_on_exit()
    return path, folder


def application_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return _create_folder(spark, checkpoint_root(spark))[0]


def scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared directory, deleted when the enclosing ``releasing_scratch`` block or application exits."""
    path, folder = _create_folder(spark, checkpoint_root(spark))
    if (tracked_folders := _scoped_folders.get()) is not None:
        tracked_folders.append(folder)
    return path


@contextmanager
def releasing_scratch() -> Iterator[None]:
    """Delete the scratch directories created inside this block on exit. Save any results elsewhere first."""
    tracked_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), folder: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that downstream steps do not recompute it.

    To keep the table after a ``releasing_scratch`` block exits, pass a ``folder`` created by ``scratch_folder``
    before entering the block.
    """
    spark = rows.sparkSession
    path = f"{folder or scratch_folder(spark)}/rows"
    file_writer(rows).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
