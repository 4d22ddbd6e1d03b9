"""Validate each Parquet file's footer against a declared schema.

Spark reads a missing column as nulls, and a null never violates a safety limit. A logger that stopped exporting a
sensor would therefore look like a plant with no trips. Only the footer distinguishes a missing column from null values.
"""

import re
import sys
import warnings
from collections.abc import Iterable, Iterator, Mapping
from functools import partial, reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from stackwatch.sources.arrow_files import arrow_finds, resolve_arrow_location
from stackwatch.sources.files import Location

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_INSPECTION_SCHEMA = "path string, n_rows long, problems string"
# Up to this many files, reading footers on the driver is faster than launching a Spark job.
_SMALL_FILE_COUNT = 32


def select_file_listing(binary_files_df: DataFrame, folder: str) -> DataFrame:
    """Select the columns that ``inspect_files`` needs from a batch or streaming ``binaryFile`` scan.

    File content is loaded only if PyArrow cannot access the directory. Otherwise the path is enough.
    """
    is_arrow_accessible = arrow_finds(
        Location(binary_files_df.sparkSession, folder).uri
    )
    content = F.lit(None).cast("binary") if is_arrow_accessible else F.col("content")
    return binary_files_df.select(
        F.col("_metadata.file_path").alias("path"), content.alias("content")
    )


def inspect_files(listing_df: DataFrame, declared: StructType) -> DataFrame:
    """Read footers on the executors and return each file's ``path``, ``n_rows`` and ``problems``.

    ``problems`` is a sorted, comma-separated list of ``missing:<column>`` and ``mistyped:<column>``, ``unreadable``
    for a non-Parquet file, or null for a valid file. Column order and extra columns are ignored.
    """
    types = _get_column_types(declared)
    output_schema = to_arrow_schema(StructType.fromDDL(_INSPECTION_SCHEMA))

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_inspect_footer(types, **file) for file in batch.to_pylist()],
                output_schema,
            )

    return listing_df.mapInArrow(inspect_batches, _INSPECTION_SCHEMA)


def read_files(
    spark: SparkSession, uris: Iterable[str], declared: StructType
) -> DataFrame:
    """Read exactly the given Parquet files, escaping any glob characters in their paths."""
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in uris]
    return (
        spark.read.schema(declared).parquet(*paths)
        if paths
        else spark.createDataFrame([], declared).limit(0)
    )


def require_columns_in_files(scan_df: DataFrame, path: str) -> None:
    """Raise an error naming the file and columns if any file scanned from ``path`` lacks a column of ``scan_df``."""
    input_files = scan_df._jdf.inputFiles()
    if not input_files or (
        len(input_files) <= _SMALL_FILE_COUNT and arrow_finds(input_files[0])
    ):
        results = map(
            partial(_inspect_footer, _get_column_types(scan_df.schema)), input_files
        )
    else:
        listing_df = select_file_listing(
            scan_df.sparkSession.read.format("binaryFile").load(path),
            unquote(input_files[0]),
        )
        invalid_df = inspect_files(listing_df, scan_df.schema).where(
            F.col("problems").contains("missing:")
        )
        results = invalid_df.orderBy("path").take(1)
    for result in results:
        _raise_on_missing_columns(result)


def require_columns_in_stream(stream_df: DataFrame, folder: str) -> DataFrame:
    """Make a Parquet file stream fail, before the micro-batch commits, if a file lacks one of its columns.

    Missing columns are read as nulls, so only the footers of files that contain a null are checked.
    """
    if not arrow_finds(Location(stream_df.sparkSession, folder).uri):
        warnings.warn(
            f"PyArrow cannot open {folder}, so files that land there later are not checked for columns"
        )
        return stream_df
    types = _get_column_types(stream_df.schema)

    def validate_footers(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        checked_paths = {None}
        for paths in batches:
            for path in set(paths.unique().to_pylist()) - checked_paths:
                _raise_on_missing_columns(_inspect_footer(types, path))
                checked_paths.add(path)
            yield pa.repeat(True, len(paths))

    path_to_check = F.when(
        reduce(or_, map(F.isnull, stream_df.columns)), F.col("_metadata.file_path")
    )
    # Mark the UDF nondeterministic so later filters are not pushed below it: they could drop all rows of a bad file.
    return stream_df.where(
        F.arrow_udf(validate_footers, "boolean").asNondeterministic()(path_to_check)
    )


def _get_column_types(declared: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in declared}


def _inspect_footer(
    types: Mapping[str, str], path: str, content: bytes | None = None
) -> dict:
    fs, source = (
        resolve_arrow_location(path)
        if content is None
        else (None, pa.BufferReader(content))
    )
    try:
        footer = pq.read_metadata(source, filesystem=fs)
    except pa.ArrowInvalid:
        return {"path": path, "n_rows": None, "problems": "unreadable"}
    actual_types = {
        field.name: _to_spark_type_name(field.type)
        for field in footer.schema.to_arrow_schema()
    }
    invalid_columns = [
        name
        for name, expected_type in types.items()
        if actual_types.get(name) != expected_type
    ]
    problems = sorted(
        f"{'mistyped' if name in actual_types else 'missing'}:{name}"
        for name in invalid_columns
    )
    return {
        "path": path,
        "n_rows": footer.num_rows,
        "problems": ",".join(problems) or None,
    }


def _to_spark_type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)


def _raise_on_missing_columns(result: Mapping) -> None:
    """Raise if a non-partition column is missing.

    Spark already rejects incompatible types and reads partition columns from directory names.
    """
    path = unquote(result["path"])
    missing_from_footer = re.findall("missing:([^,]+)", result["problems"] or "")
    if missing := [name for name in missing_from_footer if f"/{name}=" not in path]:
        raise ValueError(f"missing columns: {', '.join(missing)} in {path}")
