"""Tests for the physical plan properties that determine performance on a cluster."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.operators import joins, verification
from stackwatch.operators.features import engineer_features
from stackwatch.operators.joins import lookup_join, prefilter
from stackwatch.operators.messages import readings
from stackwatch.operators.series import Series, total
from stackwatch.queries import alarms, recordings
from stackwatch.sources.tables import read_table, table_path
from stackwatch.streaming.base import read_overlapping_time_ranges
from stackwatch.streaming.ingest import DistinctMessages
from tests.building import as_if_large, setting
from tests.comparing import assert_same_rows


def get_plan_text(df: DataFrame) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer), setting(
        df.sparkSession, "spark.sql.maxMetadataStringLength", "2000"
    ):
        df.explain()
    return buffer.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        recordings.safety_trip_status,
        recordings.true_time_to_failure,
        recordings.cumulative_hydrogen_production,
        recordings.sensor_lag_features,
        alarms.moving_average_alarms,
        alarms.rule_warning_lead_time,
        alarms.lead_time_to_onset,
    ],
)
def test_deduplication_and_windows_share_one_shuffle(spark, small_data, query):
    plan = get_plan_text(query(spark, small_data))
    assert plan.count("Exchange") == plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


def test_feature_engineering_uses_one_shuffle_and_one_sort(spark, small_data):
    plan = get_plan_text(
        engineer_features(read_table(spark, small_data, "labelled_runs"))
    )
    assert [
        plan.count(node) for node in ("FileScan", "Exchange", "Sort ", "MapInArrow")
    ] == [1, 1, 1, 1]


def collect_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute `df` and return the number of rows written by each shuffle. It must be planned with AQE disabled."""
    df.collect()
    pending_nodes = [df._jdf.queryExecution().executedPlan()]
    row_counts = []
    while pending_nodes:
        node = pending_nodes.pop()
        pending_nodes += [
            node.children().apply(i) for i in range(node.children().size())
        ]
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return row_counts


def test_splitting_skewed_series_does_not_reshuffle_other_series(spark):
    run_id = F.when(F.col("id") < 1000, 0).otherwise(1 + F.col("id") % 100)
    df = spark.range(10_000).select(run_id.alias("run"), F.col("id").alias("time"))
    with as_if_large(spark, longest_series=400), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        series = Series.of(df, ["run"], ["time"]).previous(before="time")
        row_counts = collect_shuffle_row_counts(
            series.running(elapsed=total(F.col("time") - F.col("before"))).rows
        )
    assert 10_000 <= sum(row_counts) < 12_000


@pytest.mark.parametrize(
    ("build", "scans", "shuffles"),
    [
        (recordings.cumulative_hydrogen_production, 4, 5),
        (
            lambda spark, data_dir: engineer_features(
                read_table(spark, data_dir, "labelled_runs")
            ),
            3,
            3,
        ),
    ],
)
def test_split_series_plans_have_bounded_scans_and_shuffles(
    spark, small_data, build, scans, shuffles
):
    with as_if_large(spark, longest_series=100):
        plan = get_plan_text(build(spark, small_data))
    assert 1 < plan.count("FileScan") <= scans
    assert plan.count("Exchange hashpartitioning") <= shuffles


def test_scan_prunes_unused_columns(spark, small_data):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_plan_text(recordings.horizon_labels(spark, small_data)),
    )
    assert schema == "electrolyser_id:string,run_time:double,time_to_failure:double"


def test_payload_is_parsed_once_and_topic_filter_is_pushed_down(spark, small_data):
    filtered_df = readings(read_table(spark, small_data, "broker_messages")).filter(
        "value > 1 AND sensor = 'water_flow'"
    )
    plan = get_plan_text(filtered_df.select("el", "event_time"))
    assert plan.count("from_json") == 1
    assert re.search(
        r"PushedFilters: \[[^\]]*StringStartsWith\(topic,electrolyser/\)", plan
    )


def test_overlapping_range_read_prunes_partitions_and_pushes_down_time_filter(
    spark, small_data, tmp_path
):
    view = DistinctMessages(spark, f"{tmp_path}/store")
    batch_df = view.run(
        table_path(small_data, "broker_messages"), f"{tmp_path}/checkpoint"
    ).limit(1)
    plan = get_plan_text(
        read_overlapping_time_ranges(view.table.read, batch_df, "event_time")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ = 20", plan)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(event_time", plan)


def test_lookup_is_broadcast_only_when_row_count_is_small(spark):
    df = spark.range(900).select("id", F.least(F.col("id") % 9, F.lit(5)).alias("key"))
    lookup_df = spark.range(1, 7).select(
        F.col("id").alias("key"), (-F.col("id")).alias("fact")
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        broadcast_join_df = lookup_join(
            df, lookup_df, ["key"], spread_by=["id"], how="left"
        )
        with as_if_large(spark, longest_series=150):
            shuffle_join_df = lookup_join(
                df, lookup_df, ["key"], spread_by=["id"], how="left"
            )
        assert "Broadcast" in get_plan_text(
            broadcast_join_df
        ) and "Broadcast" not in get_plan_text(shuffle_join_df)
        assert_same_rows(shuffle_join_df, broadcast_join_df)


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = prefilter(
        spark.range(100_000), [F.col("id")], spark.range(0, 100_000, 100)
    )
    assert filtered_df.filter("id % 100 = 0").count() == 1000
    assert filtered_df.count() < 1100


def test_fault_checks_stage_only_monitored_windows_when_prefilter_is_saturated(
    spark, small_data, monkeypatch
):
    messages_df = read_table(spark, small_data, "broker_messages")
    monitored_df = (
        readings(messages_df)
        .orderBy("message_id")
        .select("plant", "el", "received_at")
        .limit(1)
    )
    candidates = verification._filter_candidate_messages(
        monitored_df, messages_df, seconds=4
    ).toArrow()
    monkeypatch.setattr(joins, "_PREFILTER_BUCKETS", 1)
    assert_same_rows(
        verification._filter_candidate_messages(monitored_df, messages_df, seconds=4),
        candidates,
    )
    timestamps = candidates["received_at"].to_pylist()
    assert (max(timestamps) - min(timestamps)).total_seconds() < 8


def test_large_lookup_join_does_not_auto_broadcast_either_side(spark):
    df = spark.range(900).withColumn("key", F.col("id") % 9)
    lookup_df = spark.range(7).toDF("key")
    with as_if_large(spark, longest_series=1000):
        assert "Broadcast" not in get_plan_text(
            lookup_join(df, lookup_df, ["key"], spread_by=["id"])
        )
