import hashlib
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stackwatch.llm.batches import ALPHANUMERIC_TABLE, Words, join_texts
from stackwatch.llm.decontamination import (
    OverlapLimits,
    decontaminate,
    find_contamination,
)
from stackwatch.llm.queries import benchmark_overlap, read_corpus_table, read_documents
from stackwatch.llm.suffix_automaton import ItemAutomaton
from stackwatch.llm.window_filter import WindowFilter
from tests.building import to_records
from tests.llm.corpora import (
    assert_same_columns,
    make_documents_df,
    random_words,
    split_words,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force_decontamination(texts, items, limits: OverlapLimits) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = split_words(text, WORD_PATTERN)
        size = min(limits.max_words, math.ceil(limits.max_item_coverage * len(words)))
        for start in range(len(words) - size + 1 if words else 0):
            item_ids_by_ngram[tuple(words[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    results = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for text in texts:
        words = split_words(text, WORD_PATTERN)
        matched_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if matched_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    item_ids |= matched_ids
        results.append((len(words), len(matched_positions), *sorted(item_ids)))
    return results


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "limits",
    [
        OverlapLimits(6),
        OverlapLimits(7, 0.7),
        OverlapLimits(6, automaton_bytes=400),
        OverlapLimits(7, 0.7, automaton_bytes=400, filter_bytes=1),
    ],
)
def test_contamination_matches_brute_force_on_repetitive_and_edge_case_rows(
    spark, limits
):
    rng = random.Random(5)

    def random_text(length: int, words=("a", "B", "é")) -> str:
        return "".join(
            rng.choice(words) + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(length)
        )

    items = [(item_id, random_text(rng.randint(4, 14))) for item_id in range(25)]
    items += [
        (30, None),
        (31, "?!"),
        (None, random_text(8)),
        (2, random_text(8)),
        items[0],
        (32, "alone"),
    ]
    rows = [
        (doc_id, random_text(rng.randint(0, 60), ("A", "b", "é") * 9 + ("É", "alone")))
        for doc_id in range(200)
    ]
    rows += [
        (None, items[0][1]),
        (1, None),
        (2, ""),
        rows[7],
        (300, "other " * 400_000 + items[1][1]),
    ]
    records = to_records(
        find_contamination(
            make_documents_df(spark, rows), make_benchmark_df(spark, items), limits
        )
    )
    expected = brute_force_decontamination([text for _, text in rows], items, limits)
    actual = Counter(
        (row["doc_id"], row["n_words"], row["n_hit"], *row["item_ids"])
        for row in records
    )
    assert actual == Counter(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )


@pytest.mark.parametrize("limits", [OverlapLimits(), OverlapLimits(automaton_bytes=15)])
def test_removes_contaminated_spans_and_drops_uncleanable_documents(spark, limits):
    benchmark_df = make_benchmark_df(
        spark, [(1, "one two three"), (2, "red green blue")]
    )
    texts = [
        "é 𝄞 says: One, two, three! and so on",
        "just one two three",
        "it is red one two three green blue as ever",
        "one two and three",
        "",
        None,
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    cleaned_df = decontaminate(documents_df, benchmark_df, limits)
    rows = to_records(cleaned_df, "doc_id")
    assert {row["doc_id"]: row["text"] for row in rows} == {
        0: "é 𝄞 says: ! and so on",
        3: texts[3],
        4: "",
        5: None,
    }
    assert_same_columns(cleaned_df, documents_df, rows)


def test_window_filter_has_no_false_negatives_and_few_false_positives():
    def to_words(texts: list[list[str]]) -> Words:
        return Words.of(join_texts(pa.array(map(" ".join, texts))), ALPHANUMERIC_TABLE)

    rng = random.Random(6)
    items = [random_words(rng, rng.randint(3, 40)) for _ in range(300)]
    window_filter = WindowFilter(sum(len(" ".join(item)) for item in items))
    window_filter.add(
        to_words(items),
        OverlapLimits().window_sizes(np.array([len(item) for item in items])),
    )
    contaminated_texts = [
        [*random_words(rng, index % 3), *item[-10:]] for index, item in enumerate(items)
    ]
    assert window_filter.suspects(to_words(contaminated_texts)).all()
    fragments = [fragment for item in items for fragment in (item[:2], item[2:10])]
    assert (
        window_filter.suspects(
            to_words([*fragments, [], *(random_words(rng, 200) for _ in range(300))])
        ).mean()
        < 0.01
    )


def test_corpus_is_scanned_twice_regardless_of_automaton_count(spark):
    rng = random.Random(7)
    rows_read = spark.sparkContext.accumulator(0)

    @F.arrow_udf("string")
    def count_rows_read(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    items, texts = (
        [" ".join(random_words(rng, 30)) for _ in range(count)] for count in (4, 50)
    )
    documents_df = make_documents_df(spark, enumerate([*texts, items[0]]))
    documents_df = documents_df.select(
        "doc_id", F.explode(F.array(count_rows_read("text"))).alias("text")
    )
    cleaned_df = decontaminate(
        documents_df,
        make_benchmark_df(spark, list(enumerate(items))),
        OverlapLimits(automaton_bytes=250),
    )
    assert [row["text"] for row in to_records(cleaned_df, "doc_id")] == texts
    assert rows_read.value == 2 * 51


def test_large_benchmark_builds_automata_and_filter_on_executors(spark, monkeypatch):
    # Workers import their own copies of these classes, so the methods are removed only on the driver.
    monkeypatch.delattr(ItemAutomaton, "_extend")
    monkeypatch.delattr(WindowFilter, "add")
    rng = random.Random(8)
    limits = OverlapLimits(automaton_bytes=500)
    items = [(item_id, " ".join(random_words(rng, 30))) for item_id in range(6)]
    result_df = find_contamination(
        make_documents_df(spark, [*items, (9, "clean")]),
        make_benchmark_df(spark, items),
        limits,
    )
    assert [row["item_ids"] for row in to_records(result_df, "doc_id")] == [
        *([str(item_id)] for item_id in range(6)),
        [],
    ]


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(
            make_documents_df(spark, [(1, "some text")]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "some text")])
        ).count()
        == 0
    )


def test_benchmark_overlap_query_matches_brute_force(spark, data):
    items = [
        tuple(row.values())
        for row in to_records(read_corpus_table(spark, data, "benchmark"))
    ]
    texts = [row["text"] for row in to_records(read_documents(spark, data), "doc_id")]
    expected = [
        (
            n_words,
            n_hit,
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for n_words, n_hit, *ids in brute_force_decontamination(
            texts, items, OverlapLimits(10)
        )
    ]
    assert [
        tuple(row.values())[1:]
        for row in to_records(benchmark_overlap(spark, data), "doc_id")
    ] == expected
    assert any(row[-1] for row in expected)
