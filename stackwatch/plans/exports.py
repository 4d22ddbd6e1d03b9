"""Jobs that ingest run-to-failure CSV exports."""

from pyspark.sql import DataFrame, SparkSession

from stackwatch import schemas
from stackwatch.concurrency import in_parallel
from stackwatch.operators import exports
from stackwatch.sources.scratch import materialize, releasing_scratch
from stackwatch.sources.store import TableLayout, StoredTable, save_report, save_table
from stackwatch.sources.tables import read_parquet
from stackwatch.sources.text_lines import read_numbered_lines


@releasing_scratch()
def load_failure_csv(spark: SparkSession, lines: str, output: str) -> DataFrame:
    """Load CSV exports into a typed table under ``rows``, and save invalid lines under ``quarantine``.

    ``lines`` is the path to a table of numbered lines, or to the raw files if it ends in ``.csv``. Counts of
    accepted, skipped and rejected lines are reported under ``line_counts``.
    """
    parsed = _parse_lines(spark, lines)
    write_jobs = [
        lambda: save_table(exports.accepted_rows(parsed), f"{output}/rows"),
        lambda: save_table(exports.rejected_lines(parsed), f"{output}/quarantine"),
        lambda: save_report(exports.line_counts(parsed), f"{output}/line_counts"),
    ]
    return in_parallel(spark, write_jobs)[0]


@releasing_scratch()
def merge_failure_exports(
    spark: SparkSession, dataset: str, lines: str, store: str
) -> DataFrame:
    """Upsert new runs and corrected rows from CSV exports into a stored copy of the run-to-failure dataset.

    The first merge creates the copy under ``runs``. Later merges write only changed rows, and every
    merge is idempotent. Rejected lines accumulate under ``quarantine``.
    """
    runs_table = StoredTable(spark, f"{store}/runs", TableLayout(keys=exports.ROW_KEY))
    if not runs_table.exists():
        runs_table.replace(
            exports.to_merge_target(read_parquet(spark, dataset, schemas.FAILURE_RUNS))
        )
    parsed = _parse_lines(spark, lines)
    StoredTable(
        spark, f"{store}/quarantine", TableLayout(keys=exports.LINE_KEY)
    ).upsert(exports.rejected_lines(parsed))
    runs_table.upsert(
        exports.compute_export_upserts(runs_table.read(), exports.accepted_rows(parsed))
    )
    return runs_table.read().drop("source_line")


def _parse_lines(spark: SparkSession, lines: str) -> DataFrame:
    is_csv = lines.endswith(".csv")
    numbered_lines = (
        read_numbered_lines(spark, lines)
        if is_csv
        else read_parquet(spark, lines, schemas.FAILURE_CSV_LINES)
    )
    return materialize(exports.parse_export_lines(numbered_lines))
