"""Detect credentials in text using a single automaton for all rules.

One backward pass over the bytes finds every offset where a match of any rule starts, at a cost that is
independent of the number of rules. Each rule's own automaton then runs forward from only those offsets to
find the end of the match. The scan is map-only and requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stackwatch.llm.automata import Automaton
from stackwatch.llm.batches import (
    to_code_point_offsets,
    group_into_lists,
    join_texts,
    apply_text_udf,
    to_struct_array,
    text_start_offsets,
)
from stackwatch.llm.plumbing import evaluate_once, unique_column_name


@dataclass(frozen=True)
class Rule:
    """A detection rule that matches ``context`` followed by ``secret``, with leftmost-longest semantics.

    A match with fewer than ``min_length`` bytes after its context is dropped, but still suppresses overlapping
    matches of the same rule.
    """

    kind: str
    secret: str
    context: str = ""
    min_length: int = 1


BASE_RULES = (
    Rule(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        "(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?",
        8,
    ),
    Rule("access", "AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", "[0-9a-f]{32,}"),
)
# Published formats of access tokens and keys.
SERVICE_RULES = (
    Rule(
        "private_key",
        "-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("github", "(gh[pousr]|github_pat)_[A-Za-z0-9_]+", min_length=40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule("stripe", "[sr]k_live_[A-Za-z0-9]+", min_length=24),
    Rule("google", "AIza[A-Za-z0-9_-]+", min_length=39),
    Rule(
        "jwt", "eyJ[A-Za-z0-9_-]+\\.eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", min_length=30
    ),
    Rule("bearer", "[A-Za-z0-9+/_.=-]+", "Bearer +", 20),
    Rule("url_password", "[^\\s/:@]+@", "://[^\\s/:@]+:", 5),
)
DEFAULT_RULES = BASE_RULES + SERVICE_RULES


def scan_secrets(
    documents: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (``kind``, ``start``, ``end``) structs, for each input row.

    Spans cover the whole match, use code point offsets and are end-exclusive. They are sorted by start, then by
    rule order, and spans of different kinds may overlap. Texts are never truncated; null and empty texts have
    no spans.
    """
    return documents.select(
        "doc_id", evaluate_once(_secret_spans_column(documents, rules)).alias("spans")
    )


def redact_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret span, or group of overlapping spans, with ``mask``. Null texts stay null."""
    spans_column_name = unique_column_name(documents, "spans")
    text = F.col("text")

    def redact_span(acc: Column, span: Column) -> Column:
        prefix_and_mask = F.concat(
            F.substring(text, acc["end"] + 1, span["start"] - acc["end"]), F.lit(mask)
        )
        redacted = F.concat(
            acc["text"],
            F.when(span["start"] >= acc["end"], prefix_and_mask).otherwise(""),
        )
        return F.struct(
            redacted.alias("text"), F.greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remainder(acc: Column) -> Column:
        return F.concat(acc["text"], F.substr(text, acc["end"] + 1))

    initial_acc = F.struct(F.lit("").alias("text"), F.lit(0).alias("end"))
    scanned_df = documents.withColumn(
        spans_column_name, evaluate_once(_secret_spans_column(documents, rules))
    )
    return scanned_df.withColumn(
        "text",
        F.aggregate(spans_column_name, initial_acc, redact_span, append_remainder),
    ).drop(spans_column_name)


def _secret_spans_column(documents: DataFrame, rules: Sequence[Rule]) -> Column:
    spans_type = "array<struct<kind: string, start: int, end: int>>"
    return apply_text_udf(
        documents.sparkSession,
        _get_scanner(tuple(rules)).spans,
        F.col("text"),
        spans_type,
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        patterns = [f"(?:{rule.context})(?:{rule.secret})" for rule in rules]
        self._rules = rules
        self._starts = Automaton.compile(patterns, finds_starts=True)
        self._matches = [Automaton.compile([pattern]) for pattern in patterns]
        self._contexts = [Automaton.compile([rule.context]) for rule in rules]

    def spans(self, texts: pa.Array) -> pa.Array:
        data = join_texts(texts)
        byte_starts, rule_indices, byte_ends = (
            np.array(list(self._find(data)), np.int64).reshape(-1, 3).T
        )
        kinds = pa.array([rule.kind for rule in self._rules], pa.string()).take(
            rule_indices
        )
        char_starts, char_ends = to_code_point_offsets(
            data, np.stack([byte_starts, byte_ends])
        )
        row_indices = (
            np.searchsorted(text_start_offsets(data), byte_starts, "right") - 1
        )
        return group_into_lists(
            to_struct_array(kind=kinds, start=char_starts, end=char_ends),
            row_indices,
            len(texts),
        )

    def _find(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        states = self._starts.states_after(data[::-1])[::-1]
        match_starts = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        start_indices, rule_indices = np.nonzero(
            self._starts.accepts[states[match_starts]]
        )
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in zip(
            match_starts[start_indices].tolist(), rule_indices.tolist()
        ):
            if start >= last_match_ends[rule_index]:
                end = last_match_ends[rule_index] = self._matches[
                    rule_index
                ].longest_match(data, start)
                if end - self._contexts[rule_index].longest_match(data, start) >= max(
                    1, self._rules[rule_index].min_length
                ):
                    yield start, rule_index, end


@cache
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)
