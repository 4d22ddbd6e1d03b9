"""Decode broker messages into readings and statuses, and encode states as messages.

The decoders support both batch and streaming DataFrames and never fail on a malformed payload.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.json_schema import broken_rules
from stackwatch.functions.measurements import run_name
from stackwatch.functions.rules import (
    TRIPPED,
    SafetyLimits,
    null_to_false,
    matching_condition_names,
    trip_status,
)
from stackwatch.functions.strict_json import (
    INTEGER,
    NUMBER,
    STRING,
    JsonType,
    is_json_object,
    allow_duplicate_json_keys,
    parse_json_object,
    get_typed_field,
    parse_typed_object,
)
from stackwatch.functions.times import from_unix_seconds
from stackwatch.functions.topics import (
    STATUS_LEVEL,
    is_envelope_topic,
    is_plant_topic,
    is_status_topic,
    topic_level,
    unit_topic,
)
from stackwatch.operators.relational import keep_last, expand_struct
from stackwatch.operators.series import last_non_null, row_count
from stackwatch.operators.trips import run_series
from stackwatch.schemas import ARRIVAL_ORDER, CELLS, UNIT_KEY, UNIT_SENSORS

POINT_KEY = (*UNIT_KEY, "sensor", "event_time")
STATUS_KEY = (*UNIT_KEY, "event_time")

# Unix timestamps at or above this value are assumed to be milliseconds sent by mistake.
MAX_UNIX_SECONDS = 4e9

_PAYLOAD_FIELDS = {
    "el": STRING,
    "sensor": STRING,
    "cell": INTEGER,
    "unit": STRING,
    "timestamp": NUMBER,
    "value": NUMBER,
    "status": STRING,
    "reason": STRING,
    "sequence_id": INTEGER,
}
ENVELOPE_FIELDS = {
    "ts": STRING,
    "site_id": STRING,
    "stack_id": STRING,
    "sensor_id": STRING,
    "metrics.value": NUMBER,
    "metrics.unit": STRING,
    "quality.qos": INTEGER,
    "quality.status": STRING,
    "quality.seq": INTEGER,
}
_UTC_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?Z\z"


def decode(messages: DataFrame) -> DataFrame:
    """Parse messages on plant topics, adding the plant, payload fields, ``event_time`` and any ``problem``."""
    allow_duplicate_json_keys(messages.sparkSession)
    topic = F.col("topic")
    payload = F.col("payload")
    seconds = F.col("_fields.timestamp")
    fields = parse_typed_object(payload, _PAYLOAD_FIELDS)
    parsed = expand_struct(
        messages.filter(is_plant_topic(topic)), F.struct(fields.alias("_fields"))
    )

    def has_field(name: str) -> Column:
        return F.col(f"_fields.{name}").isNotNull()

    has_valid_time = null_to_false((seconds >= 0) & (seconds < MAX_UNIX_SECONDS))
    has_body = F.when(is_status_topic(topic), has_field("status")).otherwise(
        has_field("sensor") & has_field("value")
    )
    problem = (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(F.col("_fields").isNull(), "not_json_object")
        .when(
            ~(has_field("el") & has_valid_time & has_field("sequence_id")), "bad_header"
        )
        .when(~has_body, "bad_body")
    )
    unit = F.col("_fields.unit")
    return parsed.select(
        *messages.columns,
        topic_level(topic, 2).alias("plant"),
        *[
            f"_fields.{name}"
            for name in ("el", "sensor", "value", "status", "reason", "sequence_id")
        ],
        F.col("_fields.cell").try_cast("int").alias("cell"),
        F.when(unit == "LPM", "L/min").otherwise(unit).alias("unit"),
        from_unix_seconds(F.when(has_valid_time, seconds)).alias("event_time"),
        problem.alias("problem"),
    )


def prefilter_by_keywords(messages: DataFrame, *keywords: str) -> DataFrame:
    """Drop messages whose payload cannot contain any of the keywords, without parsing the JSON.

    Payloads containing a backslash are always kept, since an escape sequence could encode a keyword.
    """
    return messages.filter(
        reduce(
            or_, [F.col("payload").contains(keyword) for keyword in (*keywords, "\\")]
        )
    )


def valid_messages(messages: DataFrame) -> DataFrame:
    """Decode messages and return the valid readings and statuses."""
    return decode(messages).filter(F.col("problem").isNull())


def readings(messages: DataFrame) -> DataFrame:
    """Return the valid sensor readings, including redeliveries."""
    return valid_messages(messages.filter(~is_status_topic(F.col("topic"))))


def statuses(decoded: DataFrame) -> DataFrame:
    """Return the valid statuses from decoded messages, including redeliveries."""
    valid = decoded.filter(is_status_topic(F.col("topic")) & F.col("problem").isNull())
    is_tripped = (F.col("status") == TRIPPED).alias("is_tripped")
    return valid.select(
        *STATUS_KEY, "status", "reason", is_tripped, "sequence_id", *ARRIVAL_ORDER
    )


def status_log(messages: DataFrame) -> DataFrame:
    """Deduplicate statuses by unit and event time, keeping the last to arrive."""
    return keep_last(statuses(decode(messages)), STATUS_KEY, ARRIVAL_ORDER)


def quarantined_messages(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that failed validation, with their raw payload and rejection ``reason``."""
    invalid = decoded.filter(F.col("problem").isNotNull())
    return invalid.select(
        "message_id",
        "received_at",
        "topic",
        "payload",
        F.col("problem").alias("reason"),
    )


def latest_payloads(messages: DataFrame) -> DataFrame:
    """Return the last-arriving JSON object and the count of JSON objects per plant topic (batch or streaming)."""
    allow_duplicate_json_keys(messages.sparkSession)
    json_messages = messages.filter(
        is_plant_topic(F.col("topic"))
        & is_json_object(F.col("payload"), _PAYLOAD_FIELDS)
    )
    per_topic = json_messages.groupBy("topic").agg(
        F.max(F.struct(*ARRIVAL_ORDER, "payload")).alias("last"),
        F.count("*").alias("n_messages"),
    )
    return per_topic.select(
        "topic", "last.message_id", "last.received_at", "last.payload", "n_messages"
    )


def topic_deliveries(messages: DataFrame) -> DataFrame:
    """Return the valid message count and the latest message by sequence ID per topic (batch or streaming).

    The count includes redeliveries.
    """
    is_status = is_status_topic(F.col("topic"))
    field_conditions = {
        "sensor": ~is_status,
        "value": ~is_status,
        "status": is_status,
        "reason": is_status,
    }
    body_columns = [
        F.when(condition, F.col(name)).alias(name)
        for name, condition in field_conditions.items()
    ]
    latest = F.max(
        F.struct("sequence_id", "event_time", *ARRIVAL_ORDER, "el", *body_columns)
    ).alias("last")
    per_topic = (
        valid_messages(messages)
        .groupBy("topic")
        .agg(latest, F.count("*").alias("n_messages"))
    )
    latest_values = [
        F.col("last")[name].alias(f"last_{name}")
        for name in ("sequence_id", "event_time", "value")
    ]
    return per_topic.select(
        "topic",
        "last.el",
        "last.sensor",
        "n_messages",
        *latest_values,
        "last.status",
        "last.reason",
    )


def message_fingerprint() -> Column:
    """Return a SHA-256 hash of the topic and payload, used as the deduplication key for redeliveries."""
    return F.unhex(
        F.sha2(
            F.concat_ws(" ", F.length("topic").cast("string"), "topic", "payload"), 256
        )
    )


def validate_envelopes(
    messages: DataFrame, fields: Mapping[str, JsonType] = ENVELOPE_FIELDS
) -> DataFrame:
    """Validate nested envelopes, returning each with its payload, ``problems`` and, if valid, flattened ``fields``.

    Fields are dotted paths whose last segment becomes the column name. A ``ts`` field must be a UTC timestamp.
    """
    allow_duplicate_json_keys(messages.sparkSession)
    envelopes = messages.filter(is_envelope_topic(F.col("topic"))).select(
        "message_id", "payload"
    )
    parsed = expand_struct(
        envelopes, F.struct(parse_json_object(F.col("payload")).alias("_json"))
    )
    values = {
        path: get_typed_field(F.col("_json"), path, json_type)
        for path, json_type in fields.items()
    }
    if "ts" in values:
        values["ts"] = F.when(
            values["ts"].rlike(_UTC_TIMESTAMP_PATTERN),
            values["ts"].try_cast("timestamp"),
        )
    names = {path: path.rpartition(".")[2] for path in values}
    flattened = expand_struct(
        parsed, F.struct(*[value.alias(names[path]) for path, value in values.items()])
    )
    invalid_paths = F.array_join(
        matching_condition_names(
            {path: F.col(names[path]).isNull() for path in sorted(names)}
        ),
        ",",
    )
    problems = F.when(F.col("_json").isNull(), "payload").otherwise(
        F.nullif(invalid_paths, F.lit(""))
    )
    is_valid = F.col("problems").isNull()
    return flattened.withColumn("problems", problems).select(
        "message_id",
        is_valid.alias("is_valid"),
        "problems",
        *[F.when(is_valid, F.col(name)).alias(name) for name in names.values()],
        "payload",
    )


def check_envelopes(messages: DataFrame, schema: Mapping[str, Any]) -> DataFrame:
    """Return nested envelopes with a ``broken_rules`` array of JSON Schema violations, which is empty if valid."""
    allow_duplicate_json_keys(messages.sparkSession)
    envelopes = messages.filter(is_envelope_topic(F.col("topic")))
    return expand_struct(
        envelopes,
        F.struct(broken_rules(F.col("payload"), schema).alias("broken_rules")),
    )


def encode_states(
    states: DataFrame,
    catalog: DataFrame,
    plant: str = "plant-A",
    limits: SafetyLimits = SafetyLimits(),
) -> DataFrame:
    """Encode each distinct state as the messages a unit would publish: one per non-null sensor value, plus a status."""
    return encode_ticks(state_ticks(states, limits), catalog, plant)


def state_ticks(states: DataFrame, limits: SafetyLimits = SafetyLimits()) -> DataFrame:
    """Deduplicate states and add the tick number and latest trip reason needed for encoding. Requires complete runs."""
    return (
        run_series(states)
        .running(_tick=row_count(), _reason=last_non_null(limits.violation()))
        .rows
    )


def encode_ticks(ticks: DataFrame, catalog: DataFrame, plant: str) -> DataFrame:
    """Encode ``state_ticks`` output as messages (batch or streaming)."""
    values = {name: F.col(name) for name in UNIT_SENSORS}
    values.update(
        {name: F.get("cell_voltages", index) for index, name in enumerate(CELLS)}
    )
    values[STATUS_LEVEL] = F.lit(None).cast("double")
    channels = F.stack(
        F.lit(len(values)),
        *[arg for name, value in values.items() for arg in (F.lit(name), value)],
    )
    is_status = F.col("_channel") == STATUS_LEVEL
    value = F.col("value")
    # Safe to broadcast: sensor names are unique in the catalog, so this has at most twelve rows.
    sensor_lookup = F.broadcast(catalog.filter(F.col("sensor").isin(*UNIT_SENSORS)))
    unpivoted = (
        ticks.select(
            run_name().alias("el"),
            "run_time",
            "_tick",
            "_reason",
            channels.alias("_channel", "value"),
        )
        .join(sensor_lookup, F.col("_channel") == F.col("sensor"), "left")
        .filter(is_status | (value.isNotNull() & F.col("sensor").isNotNull()))
    )
    messages = unpivoted.select(
        unit_topic(
            F.lit(plant), F.col("el"), F.coalesce("topic_path", "_channel")
        ).alias("topic"),
        "run_time",
        "el",
        "sensor",
        "cell",
        "unit",
        _round_to_places(value, F.col("decimals")).alias("value"),
        F.when(is_status, trip_status(F.col("_reason").isNotNull())).alias("status"),
        F.when(is_status, F.col("_reason")).alias("reason"),
        (F.col("_tick") - 1).alias("sequence_id"),
    )
    payload_columns = [
        F.col("run_time" if name == "timestamp" else name).alias(name)
        for name in _PAYLOAD_FIELDS
    ]
    return messages.withColumn(
        "payload", F.to_json(F.struct(*payload_columns), {"ignoreNullFields": "true"})
    )


def with_delivery_columns(encoded: DataFrame) -> DataFrame:
    """Add the message log's delivery columns, using each message's event time as its arrival time."""
    seconds = F.least(F.greatest("run_time", F.lit(0.0)), F.lit(MAX_UNIX_SECONDS))
    return encoded.withColumns(
        {
            "message_id": F.xxhash64("topic", "run_time"),
            "received_at": from_unix_seconds(seconds),
            "publisher": F.lit(None).cast("string"),
        }
    )


def _round_to_places(value: Column, places: Column) -> Column:
    """Round to a per-row number of decimal places, since the built-in requires a constant scale.

    Values too large to represent those decimal places are returned unchanged.
    """
    factor = F.pow(F.lit(10.0), places)
    return F.when(
        F.abs(value * factor) < float(2**52), F.rint(value * factor) / factor
    ).otherwise(value)
