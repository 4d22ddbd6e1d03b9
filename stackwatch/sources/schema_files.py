"""Load JSON Schema files, resolve references between them and map them to topics."""

import json
import posixpath
from functools import cache, partial
from typing import Any

from pyspark.sql import SparkSession

from stackwatch.functions.json_references import inline_references
from stackwatch.operators.conformance import TopicSchema
from stackwatch.sources.files import Location

_INDEX_FIELDS = {"name", "schema", "topic_filter"}


def read_schema(spark: SparkSession, path: str) -> dict:
    """Read a JSON Schema file and inline its references, both internal and to files at relative paths."""
    folder, name = posixpath.split(str(path))
    load_document = cache(partial(_read_json, spark, folder))
    return inline_references(load_document(name), load_document, name)


def read_topic_schemas(spark: SparkSession, index_path: str) -> list[TopicSchema]:
    """Read the schemas listed in an index file, with their names and topic filters, in index order."""
    folder, name = posixpath.split(str(index_path))
    entries = _read_json(spark, folder, name)
    if not (
        isinstance(entries, list) and entries and all(map(_is_index_entry, entries))
    ):
        raise ValueError(
            f"{index_path} must list objects with a name, a schema, a topic_filter and perhaps a last_level"
        )
    schemas = [
        read_schema(spark, posixpath.join(folder, entry["schema"])) for entry in entries
    ]
    return [
        TopicSchema(**entry | {"schema": schema})
        for entry, schema in zip(entries, schemas, strict=True)
    ]


def _is_index_entry(entry: Any) -> bool:
    return isinstance(entry, dict) and entry.keys() - {"last_level"} == _INDEX_FIELDS


def _read_json(spark: SparkSession, folder: str, name: str) -> Any:
    path = posixpath.join(folder, name)
    location = Location(spark, path)
    if not location.is_file():
        raise FileNotFoundError(f"no schema file at {path}")
    try:
        return json.loads(location.read_text())
    except json.JSONDecodeError as error:
        raise ValueError(f"the schema file {path} is not JSON: {error}") from error
