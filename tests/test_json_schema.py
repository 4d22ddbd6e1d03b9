"""Tests for JSON Schema validation of payloads. The invalid payloads are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from stackwatch import schemas
from stackwatch.functions.json_schema import broken_rules
from stackwatch.operators.conformance import TopicSchema, offending_messages
from stackwatch.operators.messages import check_envelopes
from stackwatch.plans.broker import audit_sender_conformance, validate_with_schema
from stackwatch.queries import traffic
from stackwatch.sources.store import read_saved
from stackwatch.sources.tables import create_small_dataframe
from tests.building import at, with_message_ids, to_records, write_parquet

LEVEL_SCHEMA = {"type": ["integer", "null"], "minimum": 0, "maximum": 9}
SCHEMA = {
    "title": "tank",
    "required": ["name"],
    "additionalProperties": False,
    "properties": {
        "name": {"type": "string"},
        "a.b": {"enum": [1, True, None, "2"]},
        "sealed": {"additionalProperties": False},
        "tank": {
            "type": "object",
            "properties": {
                "gauge": {"required": ["level"], "properties": {"level": LEVEL_SCHEMA}}
            },
        },
    },
}
CASES = {
    '{"name": "x"}': [],
    "{}": ["name required"],
    '{"name": null}': ["name type"],
    '{"name": 1, "name": "x"}': [],
    '{"n\\u0061me": "x", "Name": 1}': ["Name additionalProperties"],
    '{"name": "x", "a.b": 1.0}': [],
    '{"name": "x", "a.b": null}': [],
    '{"name": "x", "a.b": 2}': ["a.b enum"],
    '{"name": "x", "a.b": "true"}': ["a.b enum"],
    '{"name": "x", "a.b": [1]}': ["a.b enum"],
    '{"name": "x", "sealed": {"k": null}}': ["sealed.k additionalProperties"],
    '{"name": "x", "sealed": 3}': [],
    '{"name": "x", "tank": [{"gauge": {}}]}': ["tank type"],
    '{"name": "x", "tank": {"gauge": {}}}': ["tank.gauge.level required"],
    '{"name": "x", "tank": {"gauge": {"level": null}}}': [],
    '{"name": "x", "tank": {"gauge": {"level": 9.0}}}': [],
    '{"name": "x", "tank": {"gauge": {"level": 0e3}}}': [],
    '{"name": "x", "tank": {"gauge": {"level": "10"}}}': ["tank.gauge.level type"],
    '{"name": "x", "tank": {"gauge": {"level": 1e40}}}': ["tank.gauge.level maximum"],
    '{"name": "x", "tank": {"gauge": {"level": -0.5}}}': [
        "tank.gauge.level minimum",
        "tank.gauge.level type",
    ],
    **dict.fromkeys(
        (None, "", "[]", '{"name": "x"} 1', '{"name": NaN}'),
        ["payload not_json_object"],
    ),
}


def make_envelope_messages(payloads) -> list[dict]:
    return with_message_ids(
        [
            {"received_at": at(0), "topic": "sites/north/envelope", "payload": payload}
            for payload in payloads
        ]
    )


def test_reports_every_violation_with_its_path(spark):
    validated_df = check_envelopes(
        create_small_dataframe(
            spark, make_envelope_messages(CASES), schemas.BROKER_MESSAGES
        ),
        SCHEMA,
    )
    violations_by_payload = {
        row["payload"]: row["broken_rules"] for row in to_records(validated_df)
    }
    assert {
        payload: sorted(" ".join(v.values()) for v in violations)
        for payload, violations in violations_by_payload.items()
    } == CASES


@pytest.mark.parametrize(
    "rule",
    [{"oneOf": [{}]}, {"type": "text"}, {"additionalProperties": {}}, {"minimum": "1"}],
)
def test_rejects_unsupported_schema_rules(spark, rule):
    with pytest.raises(
        ValueError, match=f"unsupported rule '{next(iter(rule))}'.* of tank.level"
    ):
        broken_rules(
            F.col("payload"), {"properties": {"tank": {"properties": {"level": rule}}}}
        )


def test_validation_job_quarantines_invalid_messages_and_requires_schema_file(
    spark, tmp_path
):
    messages_path = write_parquet(
        tmp_path / "messages.parquet",
        make_envelope_messages(['{"name": "x"}', "{}"]),
        schemas.BROKER_MESSAGES,
    )
    with pytest.raises(FileNotFoundError, match="no schema file"):
        validate_with_schema(spark, messages_path, f"{tmp_path}/schema.json", tmp_path)
    (tmp_path / "schema.json").write_text(json.dumps(SCHEMA))
    violations_df = validate_with_schema(
        spark, messages_path, f"{tmp_path}/schema.json", tmp_path
    )
    assert to_records(violations_df) == [
        {"message_id": 1, "path": "name", "rule": "required"}
    ]
    assert [
        row["payload"] for row in to_records(read_saved(spark, tmp_path / "valid"))
    ] == ['{"name": "x"}']
    assert [
        row["payload"] for row in to_records(read_saved(spark, tmp_path / "quarantine"))
    ] == ["{}"]


CELLS_SCHEMA = {
    "$defs": {
        "volt/age": {"type": "number", "exclusiveMinimum": 0, "exclusiveMaximum": 3}
    },
    "definitions": {
        "row": {"items": {"$ref": "#/$defs/volt~1age"}, "minItems": 1, "maxItems": 2}
    },
    "allOf": [{"properties": {"kind": {"const": "cells"}}}],
    "properties": {
        "rows": {
            "type": "array",
            "items": {"$ref": "#/definitions/row", "type": "array"},
        },
        "tag": {"pattern": "^[a-z$]+$", "minLength": 2, "maxLength": 3},
        "note": {"pattern": "o"},
    },
}
CELL_CASES = {
    '{"kind": "cells", "rows": [[1.5], [0.1, 2.9]], "tag": "a$", "note": "not anchored"}': [],
    '{"kind": null}': ["kind const"],
    '{"rows": [[], [1, 2, 1]]}': ["rows.0 minItems", "rows.1 maxItems"],
    '{"rows": [[1], [0, 3]]}': [
        "rows.1.0 exclusiveMinimum",
        "rows.1.1 exclusiveMaximum",
    ],
    '{"rows": [null, ["1"]]}': ["rows.0 type", "rows.1.0 type"],
    '{"rows": "[[0]]"}': ["rows type"],
    '{"tag": "ab\\n"}': ["tag pattern"],
    '{"tag": "𝄞"}': ["tag minLength", "tag pattern"],
    '{"tag": "\\u0061bcd"}': ["tag maxLength"],
    '{"tag": 7, "note": ["x"]}': [],
    "[1]": [],
    **dict.fromkeys(
        (None, "7", '"text"', "[1] 2", "[1]]", "[1,]"), ["payload unreadable"]
    ),
}


def test_validates_refs_arrays_patterns_and_lengths(spark):
    messages_df = create_small_dataframe(
        spark, make_envelope_messages(CELL_CASES), schemas.BROKER_MESSAGES
    )
    topic_schemas = [
        TopicSchema("other", {"required": ["x"]}, "sites/#", "status"),
        TopicSchema("cells", CELLS_SCHEMA, "sites/+/+"),
    ]
    violations_by_payload = {
        row["payload"]: row["broken_rules"]
        for row in to_records(offending_messages(messages_df, topic_schemas))
    }
    actual = {
        payload: sorted(
            " ".join(v.values()) for v in violations_by_payload.get(payload, [])
        )
        for payload in CELL_CASES
    }
    assert actual == CELL_CASES


@pytest.mark.parametrize(
    "reference",
    ["#/$defs/absent", "absent.json#/a", "#anchor", "https://example.org/a", "#"],
)
def test_error_identifies_unresolvable_ref(spark, tmp_path, reference):
    messages_path = write_parquet(
        tmp_path / "messages.parquet", [], schemas.BROKER_MESSAGES
    )
    (tmp_path / "index.json").write_text(
        json.dumps([{"name": "all", "schema": "all.json", "topic_filter": "#"}])
    )
    with pytest.raises(FileNotFoundError, match="no schema file at .*all.json"):
        audit_sender_conformance(
            spark, messages_path, f"{tmp_path}/index.json", tmp_path
        )
    (tmp_path / "all.json").write_text(json.dumps({"items": {"$ref": reference}}))
    with pytest.raises(ValueError) as exc_info:
        audit_sender_conformance(
            spark, messages_path, f"{tmp_path}/index.json", tmp_path
        )
    assert f"reference {reference!r}" in str(exc_info.value)


def test_audit_counts_violations_in_object_and_array_payloads_by_topic_schema(
    spark, tmp_path
):
    valid_reading = {
        "el": "EL1",
        "timestamp": 1.5,
        "sequence_id": 2.0,
        "sensor": "s",
        "value": 1,
    }
    topic_payloads = [
        ("electrolyser/north/EL1/flow", valid_reading),
        (
            "electrolyser/north/EL1/flow",
            [
                valid_reading | {"unit": "LPM"},
                7,
                valid_reading | {"el": "EL1\n", "sensor": ""},
            ],
        ),
        ("electrolyser/north/status", valid_reading),
        ("electrolyser/north/EL1/deep/status", valid_reading),
        ("electrolyser/north", {}),
    ]
    messages = [
        {"received_at": at(second), "topic": topic, "payload": json.dumps(payload)}
        for second, (topic, payload) in enumerate(topic_payloads)
    ]
    write_parquet(
        tmp_path / "broker_messages.parquet",
        with_message_ids(messages),
        schemas.BROKER_MESSAGES,
    )
    assert [
        tuple(row.values())
        for row in to_records(traffic.audit_sender_conformance(spark, tmp_path), "path")
    ] == [
        ("north", "reading", "0.unit", "pattern", 1, at(1)),
        ("north", "reading", "1", "type", 1, at(1)),
        ("north", "reading", "2.el", "pattern", 1, at(1)),
        ("north", "reading", "2.sensor", "minLength", 1, at(1)),
        ("north", "status", "status", "required", 2, at(3)),
    ]
