"""Strict JSON parsing: no coercion between strings and numbers in either direction, and no trailing content.

Spark's JSON functions are lenient in all three cases, which would hide malformed payloads from faulty senders.
Call ``allow_duplicate_json_keys`` on the session before using these expressions.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


class JsonType(NamedTuple):
    """A JSON type with its SQL type, a regex for its variant types, and a regex for its simplest literal form."""

    sql_type: str
    variant_types: str
    plain_form: str


_SIMPLE_INTEGER_PATTERN = r"-?+(?:0|[1-9][0-9]{0,17}+)"
STRING = JsonType("string", "^STRING", r'"[^"\\\x00-\x1f]*+"')
INTEGER = JsonType("bigint", "^BIGINT", _SIMPLE_INTEGER_PATTERN)
NUMBER = JsonType(
    "double",
    "^(BIGINT|DECIMAL|DOUBLE)",
    _SIMPLE_INTEGER_PATTERN + r"(?:\.[0-9]{1,30}+)?+",
)

# The parser rejects numbers longer than 1,000 characters. Any such number has more than this many consecutive digits.
_MAX_DIGITS = 330
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.?)*+"?|[-0-9][-+.0-9eE]*+|[^-0-9"]++'
_FULL_NUMBER_PATTERN = (
    r"\A-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][-+]?+[0-9]++)?+\z"
)


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, keeping the last value. Spark's variant parser would otherwise reject the whole text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_object(text: Column, or_array: bool = False) -> Column:
    """Parse the text as a variant if it is exactly one JSON object (or one array, with ``or_array``), else return null.

    The parser stops after the first value. To detect trailing content, the text is wrapped in an array with its own
    hash appended as a sentinel. The sentinel is the second element only if nothing else follows the object.
    """
    sentinel = F.xxhash64(text)
    body = _shorten_long_numbers(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", "variant"))

    start_pattern = r"\A[ \t\r\n]*+" + (r"[\[{]" if or_array else r"\{")
    return F.when(text.rlike(start_pattern), F.transform(F.array(wrapped), unwrap)[0])


def _shorten_long_numbers(text: Column) -> Column:
    """Replace each overlong number with the nearest double. All digits are used for rounding; none are truncated."""

    def shorten_token(token: Column) -> Column:
        rounded = F.replace(
            token.try_cast("double").cast("string"), F.lit("Infinity"), F.lit("1e999")
        )
        return F.when(
            (F.octet_length(token) > _MAX_DIGITS) & token.rlike(_FULL_NUMBER_PATTERN),
            rounded,
        ).otherwise(token)

    has_long_digit_run = (F.octet_length(text) > _MAX_DIGITS) & text.rlike(
        f"(?<![0-9])[0-9]{{{_MAX_DIGITS + 1}}}"
    )
    tokens = F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)
    return F.when(
        has_long_digit_run, F.array_join(F.transform(tokens, shorten_token), "")
    ).otherwise(text)


def get_typed_field(parsed: Column, path: str, json_type: JsonType) -> Column:
    """Extract the field at a dotted path, or null if it has the wrong JSON type or is a non-finite number."""
    raw = F.try_variant_get(parsed, f"$.{path}", "variant")
    value = raw.try_cast(json_type.sql_type)
    type_matches = F.schema_of_variant(raw).rlike(json_type.variant_types)
    return F.when(
        (
            type_matches & (F.abs(value) < float("inf"))
            if json_type is NUMBER
            else type_matches
        ),
        value,
    )


def parse_typed_object(text: Column, fields: Mapping[str, JsonType]) -> Column:
    """Parse top-level fields into a struct, with nulls for type mismatches. Return null if the text is not an object.

    Most payloads contain only the expected fields as simple literals. A regex routes those to a fast path, where the
    lenient ``from_json`` parser gives the same result in half the time.
    """
    schema = ", ".join(
        f"`{name}` {json_type.sql_type}" for name, json_type in fields.items()
    )

    def extract_fields(parsed: Column) -> Column:
        values = [
            get_typed_field(parsed, name, json_type).alias(name)
            for name, json_type in fields.items()
        ]
        return F.when(parsed.isNotNull(), F.struct(*values))

    strict_result = F.transform(F.array(parse_json_object(text)), extract_fields)[0]
    return F.when(_is_simple_object(text, fields), F.from_json(text, schema)).otherwise(
        strict_result
    )


def is_json_object(text: Column, expected_fields: Mapping[str, JsonType]) -> Column:
    """Return whether the text is exactly one JSON object. ``expected_fields`` is only used for the fast path."""
    return text.isNotNull() & (
        _is_simple_object(text, expected_fields) | parse_json_object(text).isNotNull()
    )


def _is_simple_object(text: Column, fields: Mapping[str, JsonType]) -> Column:
    field_patterns = []
    for json_type in dict.fromkeys(fields.values()):
        names = "|".join(name for name in fields if fields[name] is json_type)
        field_patterns.append(f'"(?:{names})": ?+{json_type.plain_form}')
    member_pattern = f"(?:{'|'.join(field_patterns)})"
    return text.rlike(
        rf"\A\{{{member_pattern}(?:, ?+{member_pattern}){{0,{len(fields) - 1}}}+\}}\z"
    )
