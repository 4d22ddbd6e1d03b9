import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from stackwatch.llm import passages, seeds
from stackwatch.llm.chaining import (
    Anchor,
    align_chain,
    build_chains,
    can_extend_anchor,
    has_enough_word_overlap,
    longest_through,
)
from stackwatch.llm.edit_distance import edit_distance
from stackwatch.llm.passages import find_repeated_passages, remove_repeated_passages
from stackwatch.llm.queries import read_documents, repeated_passages
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import materialize
from tests.building import to_records
from tests.llm.corpora import (
    assert_same_columns,
    make_documents_df,
    random_words,
    without_broadcasts,
    split_words,
)


def validate_and_get_coverage(matches: list[dict], texts: dict) -> dict[int, set[int]]:
    """Assert that all matches are valid and no exact repeat is missed, then return covered word positions by doc ID."""
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    coverage = defaultdict(set)
    for row in matches:
        passage = words_by_doc[row["doc_id"]][row["first_word"] : row["end_word"]]
        source = words_by_doc[row["source_doc_id"]][
            row["source_first_word"] : row["source_end_word"]
        ]
        assert (
            list(texts).index(row["source_doc_id"]) < list(texts).index(row["doc_id"])
            and len(passage) >= 50
        )
        assert (
            edit_distance(passage, source)
            <= row["edits"]
            <= 0.2 * max(len(passage), len(source)) + 1e-9
        )
        assert split_words(texts[row["doc_id"]][row["start"] : row["end"]]) == passage
        coverage[row["doc_id"]].update(range(row["first_word"], row["end_word"]))
    first_seen = {}
    for doc_id, words in words_by_doc.items():
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                != doc_id
            ):
                assert coverage[doc_id].issuperset(range(start, start + 50))
    return coverage


def test_first_chain_matches_best_score_from_quadratic_search():
    def get_gaps(earlier: Anchor, later: Anchor) -> tuple[int, int]:
        return (
            later.at - earlier.at - earlier.length,
            later.source_at - earlier.source_at - earlier.length,
        )

    for seed in range(200):
        rng = random.Random(seed)
        shifts = rng.sample(range(40), 15)
        anchors = sorted(
            Anchor(start := rng.randrange(60), start + shift, rng.randint(1, 8))
            for shift in shifts
        )
        best_scores = {}
        for anchor in anchors:
            candidate_scores = [
                best_scores[prev] - 0.1 * sum(get_gaps(prev, anchor))
                for prev in best_scores
                if min(get_gaps(prev, anchor)) >= 0
            ]
            best_scores[anchor] = anchor.length + max([0, *candidate_scores])
        chains = build_chains(anchors)
        score = sum(anchor.length for anchor in chains[0]) - 0.1 * sum(
            sum(get_gaps(*pair)) for pair in pairwise(chains[0])
        )
        assert score == pytest.approx(max(best_scores.values()))
        assert sorted(anchor for chain in chains for anchor in chain) == anchors


def test_alignment_spans_edits_and_extends_beyond_anchors():
    source = list(range(100))
    text = [
        -1,
        *source[:10],
        -2,
        *source[11:50],
        -3,
        -4,
        *source[50:80],
        *source[83:],
        -5,
    ]
    assert align_chain(text, source, [Anchor(21, 20, 8), Anchor(63, 60, 8)], 0.8) == [
        (1, 100, 0, 100, 6)
    ]


def test_pruning_bounds_have_no_false_negatives_on_repetitive_text():
    rng = random.Random(3)
    n_long_matches = 0
    n_pruned = 0

    def random_runs() -> list[int]:
        return [
            word
            for _ in range(rng.randrange(6))
            for word in [rng.randrange(4)] * rng.randint(1, 5)
        ]

    for _ in range(1500):
        prefix = random_runs()
        source_prefix = random_runs()
        min_identity = rng.choice([0.6, 0.8, 1.0])
        text = [*prefix, 7, 8, *random_runs()]
        source = [*source_prefix, 7, 8, *random_runs()]
        anchor = Anchor(len(prefix), len(source_prefix), 2)
        start, end, *_ = longest_through(text, source, anchor, min_identity)
        text, source = np.array(text), np.array(source)
        assert can_extend_anchor(text, source, anchor, end - start, min_identity)
        assert has_enough_word_overlap(text, source, end - start, min_identity)
        n_long_matches += end - start >= 10
        n_pruned += not can_extend_anchor(text, source, anchor, 10, min_identity)
    assert n_long_matches > 100 and n_pruned > 750


def test_skips_exhaustive_alignment_when_shared_words_are_far_from_anchor(monkeypatch):
    text = [*[1] * 60, *[2] * 6, *[3] * 60]
    source = [*[3] * 60, *[2] * 6, *[1] * 60]
    monkeypatch.setattr(
        passages,
        "longest_through",
        lambda *_: pytest.fail("a hopeless anchor was aligned"),
    )
    packed = (np.array(words, "<u4").tobytes() for words in (text, source))
    assert passages._align_with_fallback(
        *packed, (Anchor(60, 60, 4),), seeds.PassageRules()
    ) == [(60, 66, 60, 66, 0)]


def test_finds_exact_fuzzy_and_fragmented_passages_with_edge_case_rows(spark):
    rng = random.Random(6)

    def embed_in_filler(*parts: list[str]) -> str:
        return (
            " ".join(word for part in parts for word in (*random_words(rng, 30), *part))
            + " end."
        )

    common, fuzzy, fragmented, near_match = (
        random_words(rng, length) for length in (60, 300, 50, 50)
    )
    # Fragments of one passage, and all but one word of another, appear before their first full occurrences.
    texts = {i: embed_in_filler(fragmented[i * 5 : i * 5 + 20]) for i in range(7)} | {
        7: embed_in_filler(near_match[:49])
    }
    texts |= {
        10: embed_in_filler(fragmented, near_match),
        11: embed_in_filler(fragmented),
        12: embed_in_filler(near_match),
    }
    texts |= {
        20: embed_in_filler(fuzzy),
        21: embed_in_filler(
            [word if i % 17 else "other" for i, word in enumerate(fuzzy, 1)]
        ),
    }
    texts |= {
        30: "spam " * 70,
        31: "Spam\n" * 900,
        40: None,
        41: "",
        42: "short",
        43: "short",
        50: texts[20],
    }
    texts |= {
        i: embed_in_filler(common if i % 3 == 0 else common[:20])
        for i in range(99, 400)
    }
    texts |= {
        500: embed_in_filler(random_words(rng, 60_000), common),
        None: embed_in_filler(common),
    }
    documents_df = make_documents_df(
        spark, [*texts.items(), (20, texts[20]), (11, texts[11])]
    )
    with without_broadcasts(spark):
        matches = to_records(find_repeated_passages(documents_df))
    coverage = validate_and_get_coverage(matches, texts)
    assert set(coverage) == {10, 11, 12, 21, 31, 50, *range(102, 400, 3), 500, None}
    # The 49 shared words, one extra word and the common final word form a 51-word match with one edit.
    (suffix_match,) = (row for row in matches if row["doc_id"] == 10)
    assert (
        suffix_match["first_word"],
        suffix_match["end_word"],
        suffix_match["source_doc_id"],
        suffix_match["edits"],
    ) == (110, 161, 7, 1)
    (fuzzy_match,) = (row for row in matches if row["doc_id"] == 21)
    assert (
        fuzzy_match["first_word"],
        fuzzy_match["end_word"],
        fuzzy_match["edits"],
    ) == (30, 331, 17)
    assert (
        sum(row["doc_id"] == 11 for row in matches) == 1
        and sum(row["doc_id"] == 31 for row in matches) < 25
    )


def test_finds_edited_passages_shared_by_many_documents(spark):
    # Synthetic data: copies with up to 20% of their words replaced, at evenly spaced or random positions.
    rng = random.Random(8)
    texts = {}
    duplicate_ids = []
    for length, n_edits in [
        (50, 9),
        (50, 10),
        (60, 3),
        (60, 6),
        (60, 9),
        (60, 12),
        (100, 20),
    ] * 3:
        passage = random_words(rng, length)
        evenly_spaced = range(4, length - 1, 5)[:n_edits]
        for edit_positions in [
            (),
            evenly_spaced,
            evenly_spaced,
            *(rng.sample(range(1, length - 1), n_edits) for _ in range(10)),
        ]:
            words = [
                random_words(rng, 1)[0] if i in edit_positions else word
                for i, word in enumerate(passage)
            ]
            duplicate_ids += [len(texts)] * bool(edit_positions)
            texts[len(texts)] = " ".join(
                [*random_words(rng, 30), *words, *random_words(rng, 30)]
            )
    coverage = validate_and_get_coverage(
        to_records(find_repeated_passages(make_documents_df(spark, texts.items()))),
        texts,
    )
    assert len(coverage) == len(duplicate_ids) and set(coverage) == set(duplicate_ids)


def test_finds_source_despite_earlier_and_later_partial_quotations(spark):
    # Synthetic data: each seed's first and most recent occurrences are in documents that quote only part of the passage.
    rng = random.Random(9)
    texts = {}
    expected_sources = {}

    def add_document(words: list[str]) -> int:
        texts[len(texts)] = " ".join(
            [*random_words(rng, 30), *words, *random_words(rng, 30)]
        )
        return len(texts) - 1

    for n_edits in (1, 4, 8) * 10:
        passage = random_words(rng, 80)
        quotations = [passage[start : start + 30] for start in (0, 25, 50)]
        source_id = [
            *map(add_document, quotations),
            add_document(passage),
            *map(add_document, quotations),
        ][3]
        edit_positions = rng.sample(
            range(31, 49) if n_edits == 1 else range(1, 79), n_edits
        )
        expected_sources[
            add_document(
                [
                    "other" if i in edit_positions else word
                    for i, word in enumerate(passage)
                ]
            )
        ] = source_id
    matches = to_records(
        find_repeated_passages(make_documents_df(spark, texts.items()))
    )
    validate_and_get_coverage(matches, texts)
    assert {row["doc_id"]: row["source_doc_id"] for row in matches} == expected_sources


def test_removal_preserves_first_occurrences_and_all_rows(spark):
    passage = " ".join(random_words(random.Random(7), 55))
    documents_df = make_documents_df(
        spark,
        enumerate([f"{passage} one", f"é 𝄞 {passage}\ntwo", f"{passage} one", None]),
    )
    cleaned_df = remove_repeated_passages(documents_df)
    rows = to_records(cleaned_df, "doc_id")
    assert [row["text"] for row in rows] == [f"{passage} one", "é 𝄞 \ntwo", "", None]
    assert_same_columns(cleaned_df, documents_df, rows)


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_query_finds_all_exact_repeats(spark, data):
    texts = {
        row["doc_id"]: row["text"]
        for row in to_records(read_documents(spark, data), "doc_id")
    }
    assert (
        0
        < len(
            validate_and_get_coverage(to_records(repeated_passages(spark, data)), texts)
        )
        < len(texts) / 4
    )


def test_scratch_storage_per_word_is_bounded(spark, monkeypatch):
    # Synthetic data: each text has a later copy with one word appended.
    rng, file_sizes = random.Random(5), []
    originals = [
        " ".join(f"w{rng.randrange(10**6)}" for _ in range(5000)) for _ in range(20)
    ]
    texts = dict(enumerate([*originals, *(f"{text} more" for text in originals)]))

    def materialize_spy(df, **options):
        materialized_df = materialize(df, **options)
        file_sizes.extend(
            Location(spark, file).size() for file in materialized_df.inputFiles()
        )
        return materialized_df

    for module in (passages, seeds):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    matches = to_records(
        find_repeated_passages(
            spark.createDataFrame(list(texts.items()), "doc_id long, text string")
        )
    )
    assert sorted(
        (row["doc_id"], row["source_doc_id"], row["start"], row["end"])
        for row in matches
    ) == [
        (20 + source_id, source_id, 0, len(text))
        for source_id, text in enumerate(originals)
    ]
    assert sum(file_sizes) < 9 * 40 * 5000
