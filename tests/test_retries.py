"""Check that results are unchanged when tasks fail partway through and are retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from stackwatch.operators.augment import add_sensor_noise
from stackwatch.operators.splits import ordered_split, stratified_split
from stackwatch.sources.store import save_table
from stackwatch.sources.tables import read_table
from tests.building import as_if_large
from tests.comparing import assert_same_rows


def with_task_failures(df: DataFrame) -> DataFrame:
    """Return the same rows, failing each task at the end of its first attempt and reversing each batch on retry."""

    def fail_first_attempt(batches):
        is_retry = TaskContext.get().attemptNumber() > 0
        for batch in batches:
            yield batch[::-1] if is_retry else batch
        if not is_retry:
            raise OSError("executor lost, as staged by the test")

    return df.mapInArrow(fail_first_attempt, df.schema)


@pytest.mark.parametrize(
    "operator", [ordered_split, stratified_split, add_sensor_noise]
)
def test_task_retries_do_not_lose_duplicate_or_change_rows(
    spark, odd_data, tmp_path, operator
):
    runs_df = read_table(spark, odd_data, "failure_runs")
    with as_if_large(spark, longest_series=200):
        retried_df = save_table(
            with_task_failures(operator(with_task_failures(runs_df))), tmp_path
        )
    assert_same_rows(retried_df, operator(runs_df))
