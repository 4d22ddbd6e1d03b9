"""Resolve and inline ``$ref`` references in a JSON Schema."""

import posixpath
from collections.abc import Callable, Mapping
from typing import Any
from urllib.parse import unquote, urlsplit

_REFERENCE_KEYWORDS = {"$ref", "$defs", "definitions"}


def inline_references(
    document: Any, loader: Callable[[str], Any] | None = None, document_path: str = ""
) -> Any:
    """Return an equivalent schema with each ``$ref`` replaced by an ``allOf`` containing its target.

    ``loader`` loads other documents by relative path, and ``document_path`` is the relative path of this document.
    Unresolved, remote and circular references raise ``ValueError``.
    """

    def resolve(reference: str, file: str, pointer: str) -> Any:
        try:
            if (
                urlsplit(reference).scheme
                or pointer[:1] not in "/"
                or (file != document_path and loader is None)
            ):
                raise LookupError(reference)
            node = document if file == document_path else loader(file)
            for token in pointer.split("/")[1:]:
                node = node[
                    (
                        int(token)
                        if isinstance(node, list)
                        else token.replace("~1", "/").replace("~0", "~")
                    )
                ]
        except (LookupError, TypeError, ValueError, FileNotFoundError) as error:
            raise ValueError(f"unresolved reference {reference!r}") from error
        return node

    def expand(schema: Any, file: str, visited: tuple) -> Any:
        if not isinstance(schema, Mapping):
            return schema
        rules = {
            keyword: value
            for keyword, value in schema.items()
            if keyword not in _REFERENCE_KEYWORDS
        }
        if isinstance(properties := rules.get("properties"), Mapping):
            rules["properties"] = {
                field: expand(subschema, file, visited)
                for field, subschema in properties.items()
            }
        if isinstance(rules.get("allOf"), list):
            rules["allOf"] = [
                expand(subschema, file, visited) for subschema in rules["allOf"]
            ]
        if "items" in rules:
            rules["items"] = expand(rules["items"], file, visited)
        if "$ref" not in schema:
            return rules
        ref_path, _, pointer = unquote(reference := str(schema["$ref"])).partition("#")
        file = (
            posixpath.normpath(posixpath.join(posixpath.dirname(file), ref_path))
            if ref_path
            else file
        )
        if (file, pointer) in visited:
            raise ValueError(
                f"unsupported reference {reference!r}: it leads back to itself"
            )
        return {
            "allOf": [
                rules,
                expand(
                    resolve(reference, file, pointer), file, (*visited, (file, pointer))
                ),
            ]
        }

    return expand(document, document_path, ())
