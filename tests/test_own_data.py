"""Tests for jobs on non-standard inputs: custom limits, custom log schemas, and inputs that yield no rows."""

import pytest

from stackwatch.cli import main
from stackwatch.functions.strict_json import INTEGER, STRING
from stackwatch.operators.messages import validate_envelopes
from stackwatch.schemas import BROKER_MESSAGES, FAULT_SCHEDULE, STACK_STATES
from stackwatch.sources.store import read_saved
from stackwatch.sources.tables import create_small_dataframe
from tests.building import to_records, state, write_parquet


def write_recordings(output_dir, states: list[dict]) -> list[str]:
    schedule = [
        {
            "schedule_id": 1,
            "run_id": 2,
            "fault": "pump_failure",
            "start_time": 0.0,
            "synthetic": False,
        }
    ]
    return [
        write_parquet(output_dir / "states.parquet", states, STACK_STATES),
        write_parquet(output_dir / "schedule.parquet", schedule, FAULT_SCHEDULE),
    ]


def test_safety_limits_determine_whether_dataset_is_empty(spark, tmp_path):
    rows = [
        state(1, 0.0),
        state(2, 0.0, water_flow=0.4),
        state(2, 1.0, water_flow=0.3),
        state(2, 2.0, water_flow=0.1),
    ]
    states_path, schedule_path = write_recordings(tmp_path, rows)
    command = [
        "build-run-to-failure-dataset",
        "--states",
        states_path,
        "--schedule",
        schedule_path,
        "--output",
        str(tmp_path),
    ]
    assert main(command) == 0 and read_saved(spark, tmp_path / "dataset").isEmpty()
    assert main([*command, "--min-water-flow", "0.2"]) == 0
    assert [
        row["time_to_failure"]
        for row in to_records(read_saved(spark, tmp_path / "dataset"), "run_time")
    ] == [2, 1]


def test_validate_envelopes_accepts_custom_schema(spark):
    payloads = [
        '{"tag": "a", "body": {"count": 3}}',
        '{"tag": "a", "body": {"count": "3"}}',
    ]
    messages = [
        {"message_id": i, "topic": "sites/p/envelope", "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    validated_df = validate_envelopes(
        create_small_dataframe(spark, messages, BROKER_MESSAGES),
        {"tag": STRING, "body.count": INTEGER},
    )
    assert {row["problems"]: row["count"] for row in to_records(validated_df)} == {
        None: 3,
        "body.count": None,
    }
