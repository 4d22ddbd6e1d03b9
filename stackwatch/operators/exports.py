"""Validate run-to-failure CSV exports and upsert their rows into the target table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stackwatch.operators.relational import keep_last, expand_struct
from stackwatch.schemas import FAILURE_EXPORT, FAILURE_RUNS, MEASUREMENTS

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"
LINE_KEY = ("file_name", "line_no")
ROW_KEY = ("run_id", "run_time")

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_TEXT_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_HEADER_PATTERN = r'\A(?:timestamp|"timestamp")(?:,|\z)'
_NO_FAILURE_PATTERN = r',"?inf"?,[^,]*+\z'


def _field_pattern(value_pattern: str, optional: bool = True) -> str:
    value_pattern = f"(?:{value_pattern})?+" if optional else f"(?:{value_pattern})"
    return f'(?>"{value_pattern}"|{value_pattern})'


_FIELD_PATTERNS = (
    _field_pattern(_NUMBER_PATTERN, optional=False),
    *[_field_pattern(_NUMBER_PATTERN)] * len(MEASUREMENTS),
    _field_pattern("(?i:true|false)"),
    _TEXT_PATTERN,
    _field_pattern(_NUMBER_PATTERN),
    _field_pattern(f"inf|{_NUMBER_PATTERN}"),
    _field_pattern("[+-]?+[0-9]++", optional=False),
)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse each distinct line into typed fields and add an ``outcome`` column.

    Blank lines and headers are skipped. A line is accepted only if all 23 fields are present and valid for their
    types; only the run ID and time must be non-empty. Any other line is rejected in full without raising an error.
    """
    text = F.btrim("line_text", F.lit(" \t\r\n"))
    # The CSV parser alone would also accept "NaN", "1.5f", padded numbers and truncated lines.
    is_well_formed = text.rlike(r"\A" + ",".join(_FIELD_PATTERNS) + r"\z")
    fields = F.from_csv(text, FAILURE_EXPORT, {"escape": '"', "positiveInf": "inf"})
    parsed = expand_struct(lines.distinct(), F.when(is_well_formed, fields))
    time_to_failure = F.when(~text.rlike(_NO_FAILURE_PATTERN), F.col("time_to_failure"))
    max_abs_value = F.greatest(
        *map(F.abs, ("run_time", *MEASUREMENTS, "fault_severity", time_to_failure))
    )
    in_range = F.col("run_id").isNotNull() & (max_abs_value < float("inf"))
    is_blank_or_header = text.isNull() | (text == "") | text.rlike(_HEADER_PATTERN)
    return parsed.withColumn(
        "outcome",
        F.when(is_blank_or_header, SKIPPED)
        .when(in_range, ACCEPTED)
        .otherwise(REJECTED),
    )


def accepted_rows(parsed: DataFrame) -> DataFrame:
    """Return the typed rows of accepted lines, with their file name and line number."""
    return parsed.filter(F.col("outcome") == ACCEPTED).drop("line_text", "outcome")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw text of rejected lines, with their file name and line number."""
    return parsed.filter(F.col("outcome") == REJECTED).select(*LINE_KEY, "line_text")


def line_counts(parsed: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct lines and the count for each outcome."""
    outcome_counts = [
        F.count_if(F.col("outcome") == name).alias(name)
        for name in (ACCEPTED, SKIPPED, REJECTED)
    ]
    return parsed.agg(F.count("*").alias("lines"), *outcome_counts)


def to_merge_target(runs: DataFrame) -> DataFrame:
    """Deduplicate a run-to-failure table and add the lineage columns needed to merge exports into it."""
    return _with_lineage(runs.distinct(), F.lit(None), F.lit(None), F.lit("kept"))


def compute_export_upserts(target: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the accepted rows to upsert into a table created by ``to_merge_target``.

    For each key, the row with the greatest (file name, line number) takes precedence, including over previously
    merged rows. The merge is therefore idempotent, and files can be merged together or separately, in any order.
    """
    existing_line_key = F.struct(
        F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no")
    )
    matched = target.join(
        accepted.select(*ROW_KEY).distinct(), list(ROW_KEY), "left_semi"
    )
    existing = matched.select(*ROW_KEY, existing_line_key.alias("stored"), "row_origin")
    should_upsert = F.col("stored").isNull() | (F.struct(*LINE_KEY) > F.col("stored"))
    origin = F.when(F.col("row_origin") != "inserted", "replaced").otherwise("inserted")
    upserts = (
        keep_last(accepted, ROW_KEY, LINE_KEY)
        .join(existing, list(ROW_KEY), "left")
        .filter(should_upsert)
    )
    return _with_lineage(upserts, F.col("file_name"), F.col("line_no"), origin)


def _with_lineage(
    df: DataFrame, file_name: Column, line_no: Column, origin: Column
) -> DataFrame:
    return df.select(
        *StructType.fromDDL(FAILURE_RUNS).names,
        file_name.cast("string").alias("source_file"),
        line_no.cast("bigint").alias("source_line"),
        origin.alias("row_origin"),
    )
