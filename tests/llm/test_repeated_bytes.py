import random
import re
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pytest

from stackwatch.llm.buckets import BUCKET_BYTES_CONF_KEY
from stackwatch.llm.queries import read_documents, repeated_bytes
from stackwatch.llm.repeated_bytes import find_repeated_bytes, remove_repeated_bytes
from stackwatch.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.building import to_records, setting
from tests.llm.corpora import (
    assert_same_columns,
    make_documents_df,
    random_words,
    mutate_words,
    without_broadcasts,
)


def brute_force_repeated_spans(rows: list[tuple], window_size: int = 50) -> list[tuple]:
    """Return the ID, byte length, repeated spans and remaining bytes for each row."""
    ranked_texts = [
        (float("inf") if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_rank_by_window, results = {}, []
    for rank, data in sorted(ranked_texts):
        for start in range(len(data) - window_size + 1):
            first_rank_by_window.setdefault(data[start : start + window_size], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_texts):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if first_rank_by_window[data[start : start + window_size]] < rank:
                removal_mask[start : start + window_size] = b"\1" * window_size
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                [run.span() for run in re.finditer(b"\1+", removal_mask)],
                remaining_bytes,
            )
        )
    return sorted(results, key=repr)


def outcomes(result_df) -> list[tuple]:
    rows = [
        (
            row["doc_id"],
            row["n_bytes"],
            [(span["start"], span["end"]) for span in row["spans"]],
            row["kept"],
        )
        for row in to_records(result_df)
    ]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("depth", [1, 8, 13, 400])
def test_suffix_and_lcp_arrays_match_brute_force(depth):
    rng = random.Random(depth)
    texts = [
        b"",
        b"a",
        b"banana",
        b"\0" * 40,
        b"\xff" * 30 + b"a" * 30 + b"\xff" * 9,
        b"abc" * 50,
        bytes(range(256)),
    ]
    texts += [
        bytes(rng.choices(b"\0ab\xff"[: rng.randint(2, 4)], k=rng.randrange(300)))
        for _ in range(60)
    ]
    for data in texts:
        text = np.frombuffer(data, np.uint8)
        suffix_array = build_suffix_array(text, depth)
        prefixes = [
            data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
        ]
        assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
            prefixes
        )
        expected_lcp = [
            len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert build_lcp_array(text, suffix_array, depth).tolist() == expected_lcp


@pytest.mark.parametrize("size", [8, 50])
def test_spans_match_brute_force_with_skewed_data_and_edge_case_rows(spark, size):
    rng = random.Random(3)

    def random_text(n_words: int) -> str:
        return " ".join(random_words(rng, n_words))

    template = random_words(rng, 90)
    duplicate_text = random_text(70)
    long_text = random_text(9000)
    phrase = "terms and conditions apply here"
    texts = [
        duplicate_text if i % 3 == 0 else " ".join(mutate_words(rng, template, 2))
        for i in range(450)
    ]
    texts += [
        f"{random_text(3)} {phrase} {rng.choice(['and in other such places too', random_text(5)])}"
        for _ in range(200)
    ]
    texts += [
        long_text,
        *(random_text(i) + long_text[i * 999 :] for i in range(6)),
        "a" * 40_000,
        "ab" * 20_000,
    ]
    texts += ["a" * 49, "a" * 50, "b" + "ab" * 30, "\0" * 70, "x" + "\0" * 60]
    texts += [None, "", "é" * 30, "è" + "é" * 30 + "ê"]
    rng.shuffle(texts)
    intra_doc_repeat = random_text(20)
    duplicate_id_text = random_text(20)
    rows = [*enumerate(texts, -5), (None, duplicate_text), (None, None), (3, texts[8])]
    rows += [
        (900, intra_doc_repeat * 3),
        (901, duplicate_id_text),
        (901, duplicate_id_text + "."),
    ]
    with without_broadcasts(spark), setting(spark, BUCKET_BYTES_CONF_KEY, "400000"):
        actual = outcomes(find_repeated_bytes(make_documents_df(spark, rows), size))
    for row, expected in zip(
        actual, brute_force_repeated_spans(rows, size), strict=True
    ):
        assert row == expected


def test_matches_do_not_cross_document_boundaries(spark):
    text = (
        " ".join(random_words(random.Random(4), 60)).encode("ascii", "ignore").decode()
    )
    rows = [(1, text[:100]), (2, text[100:200]), (3, text[60:140]), (4, text[:200])]
    spans_by_doc = {
        doc_id: spans
        for doc_id, _, spans, _ in outcomes(
            find_repeated_bytes(make_documents_df(spark, rows))
        )
    }
    assert spans_by_doc == {1: [], 2: [], 3: [], 4: [(0, 200)]}


def test_removal_preserves_all_rows_and_multibyte_characters(spark):
    shared = "the same fifty bytes or more stand in both of these texts"
    # The characters before the shared text have the same last UTF-8 byte, and those after it the same first byte.
    documents_df = make_documents_df(
        spark, [(1, f"é{shared}é"), (2, f"a ũ{shared}è z"), (3, None), (4, shared)]
    )
    cleaned_df = remove_repeated_bytes(documents_df)
    rows = to_records(cleaned_df, "doc_id")
    assert [row["text"] for row in rows] == [f"é{shared}é", "a ũè z", None, ""]
    assert_same_columns(cleaned_df, documents_df, rows)


def test_empty_input_returns_no_rows_and_window_below_minimum_raises(spark):
    assert find_repeated_bytes(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least 8 bytes"):
        find_repeated_bytes(make_documents_df(spark, []), 7)


def test_query_matches_brute_force(spark, small_data):
    rows = [
        (row["doc_id"], row["text"])
        for row in to_records(read_documents(spark, small_data))
    ]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_repeated_spans(rows)
    ]
    assert [
        tuple(row.values())
        for row in to_records(repeated_bytes(spark, small_data), "doc_id")
    ] == sorted(expected)
