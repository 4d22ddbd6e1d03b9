"""Tests for how much data the streaming jobs shuffle and cache, using synthetic messages."""

from contextlib import nullcontext

import pytest
from stackwatch.operators.messages import decode
from stackwatch.streaming import plant
from tests.building import to_records, state


def test_plant_monitor_caches_only_quarantined_payloads(spark, tmp_path, monkeypatch):
    valid_payload = '{"el": "EL1", "sensor": "water_flow", "timestamp": 1.5, "value": 1.2, "sequence_id": 1}'
    messages_df = spark.createDataFrame(
        [(1, valid_payload), (2, "{")], "message_id long, payload string"
    ).selectExpr(
        "*",
        "timestamp_seconds(2) AS received_at",
        "'EL1' AS publisher",
        "'electrolyser/plant-A/EL1/flow' AS topic",
    )
    cached_dfs = []
    monkeypatch.setattr(plant, "cached", lambda df: nullcontext(cached_dfs.append(df)))
    monkeypatch.setattr(plant, "in_parallel", lambda *_: None)
    plant.PlantMonitor(spark, str(tmp_path), units="", catalog="").absorb(
        decode(messages_df), batch_id=0
    )
    assert [row["payload"] for row in to_records(cached_dfs[0], "message_id")] == [
        None,
        "{",
    ]
