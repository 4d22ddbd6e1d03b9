import json

import pytest
from pyspark.sql import functions as F

from stackwatch.operators.broker_audit import (
    add_filter_patterns,
    filter_by_topic,
    expand_topic_patterns,
)
from stackwatch.operators.commands import ignored_commands, route_commands
from stackwatch.operators.messages import decode, prefilter_by_keywords
from stackwatch.plans import broker
from stackwatch.queries.traffic import publish_state_messages
from stackwatch.schemas import BROKER_MESSAGES
from stackwatch.sources.kafka import from_kafka_records, to_kafka_records
from stackwatch.sources.store import read_saved
from stackwatch.sources.tables import (
    read_table,
    read_tables,
    create_small_dataframe,
    table_path,
    table_paths,
)
from stackwatch.streaming.ingest import SensorStore
from tests.building import at, to_records
from tests.comparing import assert_same_rows, expected_result

VALID_PAYLOAD = '{"el": "A", "sensor": "s", "timestamp": 1749008285.428036, "value": 1.5, "sequence_id": 7}'

# Edge-case and deliberately malformed payloads, each paired with its expected `problem` value (None if valid).
PAYLOAD_CASES = [
    (VALID_PAYLOAD, None),
    (f"\n {VALID_PAYLOAD}\t", None),
    (VALID_PAYLOAD.replace("1.5", '15e-1, "fw": {"value": "x"}'), None),
    (VALID_PAYLOAD.replace('"A"', '"\\u0041"'), None),
    *[
        (VALID_PAYLOAD.replace('"value"', f'"value": 9.5,{filler}"value"'), None)
        for filler in (
            " ",
            "  ",
            ' "x": 1, ',
            ' "fw": {"a":1,"a":2}, ',
            f' "big": {"7" * 1200}, ',
        )
    ],
    (VALID_PAYLOAD.replace("1.5", f"1.5{'0' * 1200}"), None),
    (VALID_PAYLOAD.replace("1.5", f"15{'0' * 400}e-401"), None),
    (
        VALID_PAYLOAD.replace("1.5", f'0.{"0" * 1500}15E+1501, "note": "{"9" * 400}"'),
        None,
    ),
    (VALID_PAYLOAD.replace("1.5", f"{'0' * 400}1.5"), "not_json_object"),
    (json.dumps(dict(reversed(json.loads(VALID_PAYLOAD).items())), indent=2), None),
    (VALID_PAYLOAD.replace("1.5", '1.5, "value": "last"'), "bad_body"),
    (VALID_PAYLOAD.replace("1.5", "7" * 1200), "bad_body"),
    (None, "empty"),
    ("", "empty"),
    (" ", "not_json_object"),
    (VALID_PAYLOAD[:-1], "not_json_object"),
    (f"[{VALID_PAYLOAD}]", "not_json_object"),
    (f"{VALID_PAYLOAD} trailing", "not_json_object"),
    (f"{VALID_PAYLOAD},{VALID_PAYLOAD}", "not_json_object"),
    (f"{VALID_PAYLOAD},1]", "not_json_object"),
    (VALID_PAYLOAD.replace("}", ",}"), "not_json_object"),
    (VALID_PAYLOAD.replace('"', "'"), "not_json_object"),
    (VALID_PAYLOAD.replace("1.5", "NaN"), "not_json_object"),
    (VALID_PAYLOAD.replace("1.5", "01.5"), "not_json_object"),
    ("{}", "bad_header"),
    (VALID_PAYLOAD.replace('"A"', "3"), "bad_header"),
    (VALID_PAYLOAD.replace(": 7", ": 7.0"), "bad_header"),
    (VALID_PAYLOAD.replace(": 7", ": 9223372036854775808"), "bad_header"),
    (VALID_PAYLOAD.replace("1749008285.428036", "4000000000"), "bad_header"),
    (VALID_PAYLOAD.replace("1749008285.428036", "1e300"), "bad_header"),
    (VALID_PAYLOAD.replace("1749008285.428036", "-0.5"), "bad_header"),
    (VALID_PAYLOAD.replace("1.5", '"1.5"'), "bad_body"),
    (VALID_PAYLOAD.replace("1.5", "true"), "bad_body"),
    (VALID_PAYLOAD.replace("1.5", "1e999"), "bad_body"),
    (VALID_PAYLOAD.replace('"s"', "null"), "bad_body"),
]


def test_decode_parses_payloads_strictly(spark):
    messages = [
        {
            "message_id": message_id,
            "received_at": at(0),
            "topic": "electrolyser/p/A/s",
            "payload": payload,
        }
        for message_id, (payload, _) in enumerate(PAYLOAD_CASES)
    ]
    decoded = to_records(
        decode(create_small_dataframe(spark, messages, BROKER_MESSAGES).repartition(2)),
        "message_id",
    )
    assert [(row["payload"], row["problem"]) for row in decoded] == PAYLOAD_CASES
    valid_readings = {
        (row["el"], row["value"], row["event_time"])
        for row in decoded
        if row["problem"] is None
    }
    assert valid_readings == {("A", 1.5, at(1749008285.428036))}


def test_wildcards_match_whole_topic_levels(spark, either_way):
    expected = {
        "#": {"a", "a/b", "a/b/c", "a/bb", "a//c", "a/+"},
        "a/b/#": {"a/b", "a/b/c"},
        "a/+": {"a/b", "a/bb", "a/+"},
        "+/+/c": {"a/b/c", "a//c"},
        "a/b": {"a/b"},
        "+/+/+/#": {"a/b/c", "a//c"},
    }
    topics_df = create_small_dataframe(
        spark, [{"topic": topic} for topic in expected["#"]], "topic string"
    )
    expected |= dict.fromkeys(("A/#", "a/#/c", "a/."), set())
    filters_df = create_small_dataframe(
        spark,
        [{"topic_filter": topic_filter} for topic_filter in expected],
        "topic_filter string",
    )
    patterns_df = add_filter_patterns(filters_df)
    matched_df = expand_topic_patterns(topics_df, patterns_df).join(
        patterns_df, "pattern"
    )
    actual = sorted(
        (row["topic_filter"], row["topic"]) for row in to_records(matched_df)
    )
    assert actual == sorted(
        (topic_filter, topic)
        for topic_filter, matches in expected.items()
        for topic in matches
    )
    for topic_filter, matches in expected.items():
        assert {
            row["topic"]
            for row in to_records(filter_by_topic(topics_df, [topic_filter]))
        } == matches


def test_keyword_prefilter_keeps_unicode_escaped_keywords(spark):
    payloads = [
        VALID_PAYLOAD,
        VALID_PAYLOAD.replace('"s"', '"tank"'),
        VALID_PAYLOAD.replace('"s"', '"t\\u0061nk"'),
        None,
    ]
    messages_df = create_small_dataframe(
        spark, [{"payload": payload} for payload in payloads], "payload string"
    )
    assert [
        row["payload"] for row in to_records(prefilter_by_keywords(messages_df, "tank"))
    ] == payloads[1:3]


def test_messages_round_trip_through_kafka_records(spark):
    sent = [
        {"topic": "electrolyser/p/A/s", "payload": VALID_PAYLOAD},
        {"topic": "sites/é/envelope", "payload": None},
    ]
    kafka_df = to_kafka_records(
        create_small_dataframe(spark, sent, "topic string, payload string")
    ).selectExpr(
        "*",
        "'telemetry' AS topic",
        "3 AS partition",
        "bigint(length(key)) AS offset",
        "now() AS timestamp",
    )
    received_df = from_kafka_records(kafka_df)
    assert (
        received_df.dtypes == create_small_dataframe(spark, [], BROKER_MESSAGES).dtypes
    )
    assert to_records(received_df.select("topic", "payload"), "topic") == sent
    assert received_df.select("message_id").distinct().count() == 2


@pytest.mark.parametrize("tables", ["small_data", "odd_data"])
def test_published_messages_match_recorded_states(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    published = to_records(publish_state_messages(spark, data_dir), "topic", "run_time")
    sort_keys = [("topic", "ascending"), ("run_time", "ascending")]
    expected_rows = (
        expected_result("state_message_fields", data_dir).sort_by(sort_keys).to_pylist()
    )
    for row, expected in zip(published, expected_rows, strict=True):
        payload = row.pop("payload")
        decimals = expected.pop("decimals")
        recorded_value = expected["value"]
        assert row == {**expected, "value": row["value"]}
        if recorded_value is None:
            assert row["value"] is None
        else:
            assert abs(row["value"] - recorded_value) <= 0.5000001 * 10**-decimals
            assert row["value"] == float(f"{row['value']:.{decimals}f}")
        row["timestamp"] = row.pop("run_time")
        del row["topic"]
        assert json.loads(payload) == {
            name: value for name, value in row.items() if value is not None
        }


def test_published_messages_replay_into_sensor_store(spark, small_data, tmp_path):
    input_paths = table_paths(small_data, "stack_states", "sensor_catalog")
    broker.publish_state_messages(
        spark, *input_paths, f"{tmp_path}/out", plant="replaced"
    )
    published_df = broker.publish_state_messages(spark, *input_paths, f"{tmp_path}/out")
    store = SensorStore(spark, f"{tmp_path}/store")
    points_df = store.run(f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    columns = ("el", "sensor", "cell", "unit", "value", "sequence_id")
    assert_same_rows(
        points_df.select(
            *columns, F.col("event_time").cast("double").alias("run_time")
        ),
        published_df.filter(F.col("sensor").isNotNull()).select(*columns, "run_time"),
    )
    assert store.quarantine.read().isEmpty()


def test_every_command_is_routed_or_reported_as_ignored(spark, odd_data):
    tables = read_tables(
        spark, odd_data, "fault_commands", "plant_units", "fault_catalog"
    )
    routed_ids = {row["command_id"] for row in to_records(route_commands(*tables))}
    ignored = to_records(ignored_commands(*tables))
    assert sorted([*routed_ids, *(row["command_id"] for row in ignored)]) == list(
        range(tables[0].count())
    )
    assert {row["reason"] for row in ignored} == {"unknown_unit", "unknown_fault"}


def test_valid_envelopes_are_flattened_and_invalid_ones_quarantined(
    spark, odd_data, tmp_path
):
    validated_df = broker.validate_envelopes(
        spark, table_path(odd_data, "broker_messages"), tmp_path
    )
    assert_same_rows(
        read_saved(spark, tmp_path / "envelopes"),
        validated_df.filter("is_valid").drop("is_valid", "problems"),
    )
    invalid_df = validated_df.filter("NOT is_valid").join(
        read_table(spark, odd_data, "broker_messages"), "message_id"
    )
    assert_same_rows(
        read_saved(spark, tmp_path / "quarantine"),
        invalid_df.select("message_id", "payload", "problems"),
    )


def test_fault_checks_are_aggregated_per_fault(spark, odd_data, tmp_path):
    input_paths = table_paths(
        odd_data, "fault_commands", "broker_messages", "plant_units", "fault_catalog"
    )
    checks = to_records(broker.verify_injected_faults(spark, *input_paths, tmp_path))
    for row in to_records(read_saved(spark, tmp_path / "by_fault")):
        results = [
            check["passed"] for check in checks if check["fault"] == row["fault"]
        ]
        assert (row["passes"], row["failures"]) == (
            results.count(True),
            results.count(False),
        )


def test_merge_delivery_is_order_independent_and_idempotent(spark, odd_data, tmp_path):
    messages_df = read_table(spark, odd_data, "broker_messages")
    messages_df.withColumn("delivery", F.col("message_id") % 3).write.partitionBy(
        "delivery"
    ).parquet(f"{tmp_path}/in")
    for delivery in (2, 0, 1, 0):
        merged_df = broker.merge_delivery(
            spark, f"{tmp_path}/in/delivery={delivery}", f"{tmp_path}/latest"
        )
    assert_same_rows(merged_df, expected_result("upsert_latest_readings", odd_data))
