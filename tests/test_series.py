from itertools import accumulate, groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwatch.operators.joins import asof_join, interval_join
from stackwatch.operators.series import (
    Series,
    running_max,
    last_non_null,
    running_min,
    row_count,
    total,
)
from stackwatch.sources.tables import create_small_dataframe
from tests.building import at, to_records


def make_skewed_rows() -> list[dict]:
    rng = Random(0)
    return [
        {
            "key": key,
            "time": at(step * 1.000001),
            "value": rng.choice([None, None, None, rng.randrange(100)]),
        }
        for key, length in (("hot", 300), ("lone", 1), ('odd "é"', 90), (None, 70))
        for step in range(length)
    ]


def test_window_functions_match_python_reference(spark, either_way):
    rows = make_skewed_rows()
    df = create_small_dataframe(
        spark, [*rows, *[rows[7]] * 200], "key string, time timestamp, value bigint"
    ).repartition(5)
    value = F.col("value")
    aggregated = (
        Series.of(df, ["key"], ["time"], drop_copies=True)
        .running(
            place=row_count(),
            added=total(value),
            peak=running_max(value),
            known=last_non_null(value),
        )
        .overall(length=row_count(), low=running_min(value), final=last_non_null(value))
    )
    lag_lead = (
        Series.of(df, ["key"], ["time"], drop_copies=True)
        .previous(before=value)
        .following(after=value)
    )
    actual_aggregates = {
        (row["key"], row["time"]): row for row in to_records(aggregated.rows)
    }
    actual_lag_lead = {
        (row["key"], row["time"]): row for row in to_records(lag_lead.rows)
    }
    assert len(actual_aggregates) == len(actual_lag_lead) == len(rows)

    for _, group in groupby(rows, itemgetter("key")):
        series = list(group)
        values = [row["value"] for row in series]
        non_null_values = [value for value in values if value is not None]
        for index, row in enumerate(series):
            running_values = [
                value for value in values[: index + 1] if value is not None
            ]
            assert actual_aggregates[row["key"], row["time"]] == {
                **row,
                "place": index + 1,
                "added": sum(running_values) if running_values else None,
                "peak": max(running_values, default=None),
                "known": running_values[-1] if running_values else None,
                "length": len(series),
                "low": min(non_null_values, default=None),
                "final": non_null_values[-1] if non_null_values else None,
            }
            padded = [None, *values, None]
            assert actual_lag_lead[row["key"], row["time"]] == {
                **row,
                "before": padded[index],
                "after": padded[index + 2],
            }


def test_left_join_neither_drops_nor_duplicates_rows(spark, either_way):
    df = create_small_dataframe(
        spark, make_skewed_rows(), "key string, time timestamp, value bigint"
    )
    lookup_df = create_small_dataframe(
        spark,
        [{"key": "hot", "fact": 1}, {"key": "lone", "fact": 2}],
        "key string, fact int",
    )
    joined_df = Series.of(df, ["key"], ["time"]).join(lookup_df, "left").rows
    assert dict(joined_df.groupBy("fact").count().collect()) == {
        1: 300,
        2: 1,
        None: 160,
    }


def test_skewed_key_is_split_across_window_partitions(spark):
    n_rows = 240_000
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 1000)
    skewed_df = spark.range(n_rows).select(
        key.alias("key"), (F.col("id") * 1e-9).alias("time")
    )
    series = Series.of(skewed_df, ["key"], ["time"])
    numbered = series.look_back(
        lambda df, window: df.withColumn("place", F.row_number().over(window))
    )
    assert numbered.rows.agg(F.max("place")).first()[0] < n_rows / 25


def test_empty_input_produces_empty_series(spark):
    df = create_small_dataframe(spark, [], "key string, time double")
    for keys in (["key"], []):
        assert (
            Series.of(df, keys, ["time"]).running(place=row_count()).rows.count() == 0
        )


def test_asof_join_uses_latest_update_including_nulls(spark, either_way):
    rng = Random(1)
    rows = [
        {"key": key, "time": time} for key in (1, 2, 3) for time in range(120 // key)
    ]
    updates = [
        {
            "key": key,
            "time": rng.randrange(5, 100, 5),
            "turn": index,
            "seen": rng.choice([None, index]),
        }
        for index, key in enumerate(rng.choices([1, 2, 4], k=60))
    ]
    joined_df = asof_join(
        create_small_dataframe(spark, rows, "key int, time int"),
        create_small_dataframe(spark, updates, "key int, time int, turn int, seen int"),
        ["key"],
        "time",
        tiebreak=["turn"],
    )

    def build_expected_row(row: dict) -> dict:
        candidates = [
            update
            for update in updates
            if update["key"] == row["key"] and update["time"] <= row["time"]
        ]
        return {
            **row,
            "seen": (
                max(candidates, key=itemgetter("time", "turn"))["seen"]
                if candidates
                else None
            ),
        }

    assert to_records(joined_df, "key", "time") == [
        build_expected_row(row) for row in rows
    ]


@pytest.mark.parametrize("n_intervals", [0, 12, 300])
def test_interval_join_matches_brute_force_reference(spark, n_intervals):
    rng = Random(n_intervals)
    rows = [{"key": key, "time": time} for key in (1, 2) for time in range(400)]
    intervals = []
    for interval_id in range(n_intervals):
        start = rng.randrange(10, 390, 3)
        end = None if interval_id == 5 else start + rng.choice([-3, 0, 1, 3, 3, 9, 150])
        intervals.append(
            {
                "key": rng.choice([1, 1, 1, 2, 3]),
                "number": interval_id,
                "start": start,
                "end": end,
            }
        )
    joined_df = interval_join(
        create_small_dataframe(spark, rows, "key int, time int"),
        create_small_dataframe(
            spark, intervals, "key int, number int, start int, end int"
        ),
        ["key"],
        "time",
        start="start",
        end="end",
        identity="number",
    )

    def build_expected_row(row: dict) -> dict:
        covering = sorted(
            (interval["start"], interval["number"])
            for interval in intervals
            if interval["key"] == row["key"]
            and interval["start"] <= row["time"] < (interval["end"] or 10**6)
        )
        return {
            **row,
            "number": covering[-1][1] if covering else None,
            "n_covering": len(covering),
        }

    result_df = joined_df.select("key", "time", "cover.number", "n_covering")
    assert to_records(result_df, "key", "time") == [
        build_expected_row(row) for row in rows
    ]
