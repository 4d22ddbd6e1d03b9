"""All keys, tokens and passwords here are made up for the tests."""

import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stackwatch.llm.automata import Automaton
from stackwatch.llm.queries import read_documents, secret_spans
from stackwatch.llm.secret_scan import BASE_RULES, redact_secrets, scan_secrets
from tests.building import to_records
from tests.llm.corpora import assert_same_columns, make_documents_df

PATTERNS = ["a+b", "(ab|ba){2,3}", "(?i:c)[^a]?", r"\d *x", "b.a*"]
START_AUTOMATON = Automaton.compile(PATTERNS, finds_starts=True)


def reference_regex_matches(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(["a", "b", "C", "7", "x", "\n", " " * 700, "a" * 300]),
        max_size=30,
    )
)
def test_reverse_scan_finds_match_starts_for_each_pattern(fragments):
    data = "".join(fragments).encode()
    start_mask = START_AUTOMATON.accepts[START_AUTOMATON.states_after(data[::-1])[::-1]]
    for pattern_index, pattern in enumerate(PATTERNS):
        expected_starts = [
            match.start() for match in re.finditer(f"(?={pattern})".encode(), data)
        ]
        assert start_mask[:, pattern_index].nonzero()[0].tolist() == expected_starts


def test_automata_are_minimal():
    assert len(Automaton.compile(["(a|b)*abb"]).moves) == 5
    assert (
        len(Automaton.compile(["a*a*(aa)*"]).moves)
        == len(Automaton.compile(["a*"]).moves)
        == 2
    )


@pytest.mark.parametrize("pattern", ["^a", r"(a)\1", "a(?=b)", "a+?"])
def test_compile_rejects_unsupported_regex_features(pattern):
    with pytest.raises(ValueError, match="cannot match"):
        Automaton.compile([pattern])


def test_spans_match_regex_reference_on_edge_cases(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "SeCret",
        "api_key",
        "apikey",
        "passwd",
        "=",
        "=",
        ":",
        " ",
        '"',
        "'",
        "AKIA",
        "ABCDEF123456",
    ]
    fragments += ["0123456789abcdef", "0123456789abcdef", "é", "𝄞", "\n", "toKen", "x"]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    rows += [
        (None, "token=abcdefgh"),
        (1, None),
        (2, ""),
        (3, "token=secret: abcdefghij"),
        (4, "a" * 31),
        rows[0],
    ]
    rows += [(5, "é " * 1_500_000 + "token" + " " * 3000 + "= " + "f" * 5000)]
    scanned_rows = to_records(scan_secrets(make_documents_df(spark, rows), BASE_RULES))
    spans = Counter(
        (row["doc_id"], *(tuple(span.values()) for span in row["spans"]))
        for row in scanned_rows
    )
    assert spans == Counter(
        (doc_id, *reference_regex_matches(text)) for doc_id, text in rows
    )
    assert sum(len(row["spans"]) for row in scanned_rows) > 300
    assert scan_secrets(make_documents_df(spark, [])).count() == 0


def test_redaction_applies_service_rules_and_merges_overlapping_spans(spark):
    expected_by_text = {
        f"é token = {'ab' * 20} and AKIA{'Z' * 16}.": "é [REDACTED] and [REDACTED].",
        f"push with ghp_{'Q' * 36} now": "push with [REDACTED] now",
        "db://user:made-up@host": "db[REDACTED]host",
        "-----BEGIN RSA PRIVATE KEY-----\nQUJD\n-----END RSA PRIVATE KEY-----\nbye": "[REDACTED]\nbye",
        "ghp_short and a secret garden": "ghp_short and a secret garden",
        None: None,
    }
    documents_df = make_documents_df(spark, enumerate(expected_by_text))
    redacted_df = redact_secrets(documents_df)
    rows = to_records(redacted_df, "doc_id")
    assert [row["text"] for row in rows] == list(expected_by_text.values())
    assert_same_columns(redacted_df, documents_df, rows)


def test_secret_spans_query_counts_and_hashes_base_spans(spark, data):
    texts = [row["text"] for row in to_records(read_documents(spark, data), "doc_id")]
    for row, text in zip(
        to_records(secret_spans(spark, data), "doc_id"), texts, strict=True
    ):
        spans = reference_regex_matches(text)
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{rule.kind}"] == [span[0] for span in spans].count(rule.kind)
            for rule in BASE_RULES
        )
