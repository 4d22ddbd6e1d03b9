"""Read text files with line numbers so that invalid lines can be reported by location."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.operators.series import Series, row_count
from stackwatch.sources.scratch import materialize


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return ``file_name``, ``line_no`` (1-based) and ``line_text`` for the files matching a path or glob.

    Large files are split into blocks across tasks. Each task orders its own lines, and a running count across
    blocks gives the line number within the file. If the glob spans directories, ``file_name`` includes them.
    """
    file_name = F.col("_metadata.file_name")
    glob_suffix = re.sub(r"^[^*?\[{]*", "", path)
    if depth := glob_suffix.count("/"):
        escaped_path = F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
        file_name = F.substring_index(F.url_decode(escaped_path), "/", -depth - 1)
    lines_df = spark.read.text(path).select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line_text"),
    )
    numbered_series = Series.of(
        materialize(lines_df), ["file_name"], ["block", "place"]
    ).running(line_no=row_count())
    return numbered_series.rows.select("file_name", "line_no", "line_text")
