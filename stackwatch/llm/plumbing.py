"""Spark utilities for the corpus operators: code distribution, scratch storage, document keys and column helpers."""

import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.sources.files import Location
from stackwatch.sources.scratch import (
    application_scratch_folder,
    releasing_scratch,
    scratch_folder,
)

_ARROW_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, so Python workers can import it even if it is not installed there.

    Also lowers the Arrow batch size unless the session sets it, since Spark's default is suited to narrow rows.
    """
    spark.conf.set(
        _ARROW_BATCH_BYTES_CONF_KEY, spark.conf.get(_ARROW_BATCH_BYTES_CONF_KEY, "8m")
    )
    context = spark.sparkContext
    package_dir = Path(__file__).parents[1]
    with _prepare_lock:
        if context in _prepared_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.write(module, module.relative_to(package_dir.parent))
        archive_file = Location(
            spark, f"{application_scratch_folder(spark)}/stackwatch-modules.zip"
        )
        archive_file.create(buffer.getvalue())
        context.addPyFile(archive_file.uri)
        _prepared_contexts.add(context)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[str]:
    """Set up the session for a multi-step operator, and yield the scratch directory for its result.

    Every step is materialized to shared storage, so its shuffle files are cleaned up immediately. The intermediate
    tables are deleted when the context exits.
    """
    prepare_workers(spark)
    output_dir = scratch_folder(spark)
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, "true")
    try:
        with releasing_scratch():
            yield output_dir
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF_KEY, previous_cleanup)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator, so Spark does not inline it into the filters and lambdas that use it."""
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def sanitize_text(text: Column) -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def document_key() -> Column:
    """Return a non-null key that identifies and orders documents. Rows with the same id and text share a key."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    )


def numbered(df: DataFrame, id_col: str, *sort_cols: str) -> DataFrame:
    """Add a unique id that increases by partition, then by ``sort_cols``. The caller must materialize the result.

    Sorting keeps the ids deterministic across task retries.
    """
    return df.sortWithinPartitions(*sort_cols).withColumn(
        id_col, F.monotonically_increasing_id()
    )


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans`` from ``text``. Their ``start`` and ``end`` are code point offsets, and both must ascend."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))
    segments = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    return F.when(F.size(spans) > 0, F.array_join(segments, "")).otherwise(text)
