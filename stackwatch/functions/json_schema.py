"""The rules of a JSON Schema document as one column expression, so that payloads are checked inside the scan."""

import re
from collections.abc import Callable, Mapping
from functools import reduce
from operator import ge, gt, le, lt, or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.functions.json_references import inline_references
from stackwatch.functions.strict_json import NUMBER, STRING, parse_json_object

# Where a value is: names of fields, and columns for the indices within arrays.
Path = tuple[str | Column, ...]

# Each bound with the type that it concerns, and how a number, length or size compares with it to break it.
_BOUND_KEYWORDS = {
    "minimum": ("number", lt),
    "maximum": ("number", gt),
    "exclusiveMinimum": ("number", le),
    "exclusiveMaximum": ("number", ge),
    "minLength": ("string", lt),
    "maxLength": ("string", gt),
    "minItems": ("array", lt),
    "maxItems": ("array", gt),
}
# Keywords that describe a value without restricting it.
_ANNOTATION_KEYWORDS = {
    "$schema",
    "$id",
    "$comment",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
# The JSON types, each with a pattern of the variant types that stand for it.
_VARIANT_TYPE_PATTERNS = {
    "null": "^VOID",
    "boolean": "^BOOLEAN",
    "integer": NUMBER.variant_types,
    "number": NUMBER.variant_types,
    "string": STRING.variant_types,
    "array": "^ARRAY",
    "object": "^OBJECT",
}
_ROOT_PATH = "payload"


def broken_rules(
    text: Column, schema: Mapping[str, Any], or_array: bool = False
) -> Column:
    """An array of the dotted ``path`` and the ``rule`` of everything in a JSON text that the schema forbids.

    A text that is not one JSON object breaks only ``not_json_object``; with ``or_array``, one that is neither that
    nor an array breaks only ``unreadable``. A rule for one type says nothing about values of another. A keyword
    that cannot be enforced is an error, so that no schema is half applied.
    """
    rules = inline_references(schema)

    def check(parsed: Column) -> Column:
        unreadable = F.array(
            _make_violation((), "unreadable" if or_array else "not_json_object")
        )
        return F.when(parsed.isNull(), unreadable).otherwise(
            F.array_distinct(_validate_value(parsed, rules, ()))
        )

    return _bind_once(parse_json_object(text, or_array), check)


def _validate_value(value: Column, schema: Mapping[str, Any], path: Path) -> Column:
    _check_schema_supported(schema, path)
    parts = [
        _violations_if(is_broken, F.array(_make_violation(path, rule)))
        for rule, setting in schema.items()
        if (is_broken := _violates_rule(value, rule, setting)) is not None
    ]
    parts += [_validate_value(value, rules, path) for rules in schema.get("allOf", [])]
    if schema.keys() & {"required", "properties", "additionalProperties"}:
        as_fields = value.try_cast("map<string, variant>")
        parts.append(
            _bind_once(as_fields, lambda fields: _validate_fields(fields, schema, path))
        )
    if "items" in schema:
        per_item = F.transform(
            _as_variant_array(value),
            lambda item, index: _validate_value(item, schema["items"], (*path, index)),
        )
        parts.append(F.coalesce(F.flatten(per_item), _empty_violations()))
    return F.concat(_empty_violations(), *parts)


def _violates_rule(value: Column, rule: str, setting: Any) -> Column | None:
    """Whether a value breaks a rule about itself. Other keywords give None."""
    match rule:
        case "type":
            return ~_any_of([_has_type(value, name) for name in _as_list(setting)])
        case "enum":
            return ~_any_of([_equals(value, option) for option in setting])
        case "const":
            return ~_equals(value, setting)
        case "pattern":
            return _has_type(value, "string") & ~value.try_cast("string").rlike(
                _to_java_pattern(setting)
            )
        case _ if rule in _BOUND_KEYWORDS:
            kind, is_beyond = _BOUND_KEYWORDS[rule]
            measures = {
                "string": F.length(value.try_cast("string")),
                "array": F.size(_as_variant_array(value)),
            }
            return _has_type(value, kind) & is_beyond(
                measures.get(kind, value.try_cast("double")), float(setting)
            )
    return None


def _to_java_pattern(pattern: str) -> str:
    """In a schema ``$`` is the very end of the text, whereas Java lets a line break follow it."""
    return re.sub(
        r"\\.|\[(?:\\.|[^\]\\])*\]|(\$)",
        lambda part: r"\z" if part[1] else part[0],
        pattern,
    )


def _validate_fields(fields: Column, schema: Mapping[str, Any], path: Path) -> Column:
    properties = schema.get("properties", {})
    parts = [
        _violations_if(
            ~F.map_contains_key(fields, name),
            F.array(_make_violation((*path, name), "required")),
        )
        for name in schema.get("required", [])
    ]
    parts += [
        _violations_if(
            F.map_contains_key(fields, name),
            _validate_value(fields[name], rules, (*path, name)),
        )
        for name, rules in properties.items()
    ]
    if not schema.get("additionalProperties", True):
        extra = F.filter(F.map_keys(fields), lambda name: ~name.isin(*properties))
        parts.append(
            F.transform(
                extra,
                lambda name: _make_violation((*path, name), "additionalProperties"),
            )
        )
    return _violations_if(fields.isNotNull(), F.concat(_empty_violations(), *parts))


def _check_schema_supported(schema: Any, path: Path) -> None:
    place = (
        ".".join(step if isinstance(step, str) else "*" for step in path) or _ROOT_PATH
    )
    if not isinstance(schema, Mapping):
        raise ValueError(f"the schema of {place} is not an object")
    for keyword, setting in schema.items():
        if keyword not in _ANNOTATION_KEYWORDS and not _is_supported_rule(
            keyword, setting
        ):
            raise ValueError(
                f"unsupported rule {keyword!r}: {setting!r} in the schema of {place}"
            )


def _is_supported_rule(rule: str, setting: Any) -> bool:
    match rule:
        case "type":
            return all(
                isinstance(name, str) and name in _VARIANT_TYPE_PATTERNS
                for name in _as_list(setting)
            )
        case "enum":
            return isinstance(setting, list) and all(
                _is_supported_rule("const", option) for option in setting
            )
        case "const":
            return not isinstance(setting, list | Mapping)
        case "required":
            return isinstance(setting, list) and all(
                isinstance(name, str) for name in setting
            )
        case "properties" | "items":
            return isinstance(setting, Mapping)
        case "allOf":
            return isinstance(setting, list)
        case "pattern":
            return isinstance(setting, str)
        case "additionalProperties":
            return isinstance(setting, bool)
        case _:
            return rule in _BOUND_KEYWORDS and type(setting) in (int, float)


def _as_variant_array(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _has_type(value: Column, name: str) -> Column:
    fits = F.schema_of_variant(value).rlike(_VARIANT_TYPE_PATTERNS[name])
    return fits & (value.try_cast("double") % 1 == 0) if name == "integer" else fits


def _equals(value: Column, option: str | float | bool | None) -> Column:
    if option is None:
        return _has_type(value, "null")
    if isinstance(option, bool | str):
        name = "boolean" if isinstance(option, bool) else "string"
        return _has_type(value, name) & (value.try_cast(name) == option)
    return _has_type(value, "number") & (value.try_cast("double") == float(option))


def _bind_once(value: Column, compute: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``compute`` uses it."""
    return F.transform(F.array(value), compute)[0]


def _make_violation(path: Path, rule: str) -> Column:
    steps = [F.lit(step).cast("string") for step in path or [_ROOT_PATH]]
    return F.struct(F.concat_ws(".", *steps).alias("path"), F.lit(rule).alias("rule"))


def _empty_violations() -> Column:
    return F.array().cast("array<struct<path: string, rule: string>>")


def _violations_if(condition: Column, findings: Column) -> Column:
    return F.when(condition, findings).otherwise(_empty_violations())


def _any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def _as_list(names: Any) -> list:
    return names if isinstance(names, list) else [names]
