import random
import string
from collections import Counter
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stackwatch.llm import lines as line_dedup
from stackwatch.llm.batches import ALPHANUMERIC_TABLE, Words, join_texts
from stackwatch.llm.edit_distance import (
    is_within_distance_batch,
    edit_distance,
    is_within_distance,
)
from stackwatch.llm.line_anchors import cluster_within_windows
from stackwatch.llm.line_signatures import sketches
from stackwatch.llm.lines import (
    BUCKET_CAPACITY_CONF_KEY,
    build_block_masks,
    find_repeated_lines,
    remove_repeated_lines,
    compute_simhashes,
)
from stackwatch.llm.queries import deduplicated_lines, read_documents
from tests.building import to_records, setting
from tests.llm.corpora import (
    assert_same_columns,
    make_documents_df,
    random_words,
    smallest_reachable,
    mutate_words,
    without_broadcasts,
    split_words,
)


def normalise_line(line: str) -> bytes:
    return " ".join(
        split_words(line.lower(), r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    ).encode()


def reference_simhash(normalised_line: bytes) -> int:
    hashes = [
        xxhash.xxh3_64_intdigest(word) for word in set(normalised_line.split(b" "))
    ]
    return sum(
        (2 * sum(value >> bit & 1 for value in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def brute_force_line_dedup(texts: list[str | None]) -> list[tuple]:
    """Return the line count, removed line numbers and remaining text per document. Expects ``texts`` in ID order."""
    lines_by_doc = [[] if text is None else text.split("\n") for text in texts]
    unique_lines = list(
        dict.fromkeys(
            filter(
                None,
                (
                    normalise_line(line)
                    for doc_lines in lines_by_doc
                    for line in doc_lines
                ),
            )
        )
    )
    trigram_counts = [
        Counter(line[i : i + 3] for i in range(len(line) - 2)) for line in unique_lines
    ]
    trigrams = [
        {(trigram, i) for trigram, count in counts.items() for i in range(count)}
        for counts in trigram_counts
    ]

    def is_similar(left: int, right: int) -> bool:
        min_len, max_len = sorted([len(unique_lines[left]), len(unique_lines[right])])
        max_edits = 15 * max_len // 100
        # Each edit changes the length by at most one and affects at most three trigrams.
        is_candidate = (
            max_len - min_len <= max_edits
            and len(trigrams[left] & trigrams[right]) >= max_len - 2 - 3 * max_edits
        )
        return (
            is_candidate
            and edit_distance(unique_lines[left], unique_lines[right]) <= max_edits
        )

    edges = [
        pair for pair in combinations(range(len(unique_lines)), 2) if is_similar(*pair)
    ]
    cluster_by_line = dict(
        zip(unique_lines, smallest_reachable(len(unique_lines), edges))
    )
    seen = set()
    results = []
    for text, doc_lines in zip(texts, lines_by_doc):
        removed = []
        for line_number, line in enumerate(doc_lines):
            if (cluster := cluster_by_line.get(normalise_line(line))) in seen:
                removed.append(line_number)
            elif cluster is not None:
                seen.add(cluster)
        remaining_text = "\n".join(
            line
            for line_number, line in enumerate(doc_lines)
            if line_number not in removed
        )
        results.append(
            (len(doc_lines), removed, None if text is None else remaining_text)
        )
    return results


def outcomes(result_df) -> list[tuple]:
    return [
        (row["n_lines"], row["removed_lines"], row["text"])
        for row in to_records(result_df, "doc_id")
    ]


def with_typos(
    rng: random.Random,
    line: str,
    percent: int,
    replacement_lengths: tuple[int, ...] = (1,),
) -> str:
    """Add synthetic typos at ``percent`` of the line's bytes, each with a length from ``replacement_lengths``."""
    chars = list(line)
    letter_positions = [
        i for i, char in enumerate(line) if char in string.ascii_lowercase
    ]
    for i in rng.sample(letter_positions, len(line.encode()) * percent // 100):
        replacement = rng.choice(string.ascii_lowercase.replace(line[i], ""))
        chars[i] = (replacement + line[i])[: rng.choice(replacement_lengths)]
    return "".join(chars)


def test_simhash_hamming_distances_match_reference():
    rng = random.Random(12)
    lines = [
        " ".join(random_words(rng, length) * 2)
        for length in (1, 2, 7, 254, 255, 256, 3000)
    ]
    words = Words.of(join_texts(pa.array(lines)), ALPHANUMERIC_TABLE)
    hash_lists = compute_simhashes(words, words.hashes()).view(np.uint64).tolist(), [
        reference_simhash(line.encode()) for line in lines
    ]
    actual, expected = (
        [(left ^ right).bit_count() for left, right in combinations([0, *hashes], 2)]
        for hashes in hash_lists
    )
    assert actual == expected


@pytest.mark.parametrize("key_blocks", [1, 2, 4])
def test_similar_fingerprints_match_under_at_least_one_mask(key_blocks):
    rng = random.Random(13)
    masks = build_block_masks(6, key_blocks)
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 6))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_bounded_distance_check_matches_exact_edit_distance():
    rng = random.Random(16)
    for _ in range(2000):
        original = bytes(rng.choices(b"abcdef", k=rng.randrange(80)))
        edited = b"".join(
            rng.choice([bytes([byte])] * 15 + [b"", b"x", bytes([byte, byte])])
            for byte in original
        )
        distance = edit_distance(original, edited)
        assert is_within_distance(
            original, edited, distance
        ) and not is_within_distance(original, edited, distance - 1)


def test_banded_alignment_of_long_lines_matches_exact_edit_distance():
    rng = random.Random(17)
    for _ in range(80):
        original = edited = bytes(rng.choices(b"abcd", k=rng.randint(1100, 3000)))
        max_edit_length = rng.choice([1, 5, 700])
        for _ in range(rng.randint(1, 4 + 400 // max_edit_length)):
            offset = rng.randint(0, len(edited))
            inserted = bytes(rng.choices(b"abcx", k=rng.randint(0, max_edit_length)))
            edited = (
                edited[:offset]
                + inserted
                + edited[offset + rng.randint(0, max_edit_length) :]
            )
        distance = edit_distance(original, edited)
        assert is_within_distance(
            original, edited, distance
        ) and not is_within_distance(original, edited, distance - 1)


def test_batch_distance_check_matches_exact_edit_distance():
    rng = random.Random(20)
    for _ in range(300):
        original, candidates = bytes(rng.choices(b"ab c", k=rng.randrange(150))), [
            b""
        ] * rng.randrange(2)
        for unchanged_weight in rng.choices([0, 3, 15, 200], k=rng.randint(4, 9)):
            edited = (
                rng.choice(
                    [bytes([byte])] * unchanged_weight
                    + [b"", b"x", bytes([byte, byte])]
                )
                for byte in original
            )
            candidates.append(
                b" " * rng.choice([0, 0, 20])
                + b"".join(edited)[rng.choice([0, 0, 20]) :]
            )
        distances = [edit_distance(original, candidate) for candidate in candidates]
        limits = [max(0, distance - rng.randrange(2)) for distance in distances]
        assert is_within_distance_batch(original, candidates, limits) == [
            distance <= limit for distance, limit in zip(distances, limits)
        ]


def test_windowed_clustering_matches_all_pairs_connected_components():
    rng = np.random.default_rng(18)
    for density in (0.01, 0.05, 0.2, 0.9):
        adjacency, window_ends = rng.random((200, 200)) < density, np.minimum(
            np.arange(200) + rng.integers(1, 30, 200), 200
        )
        edges = [
            (row, col)
            for row in range(200)
            for col in range(row + 1, window_ends[row])
            if adjacency[row, col]
        ]
        clusters = cluster_within_windows(
            window_ends,
            lambda rows, cols, adjacency=adjacency: np.flatnonzero(
                adjacency[rows, cols]
            ),
        )
        assert clusters.tolist() == smallest_reachable(200, edges)


def test_recall_is_at_least_90_percent_across_line_lengths_and_typo_rates(spark):
    rng, texts = random.Random(19), []
    cases = list(product((12, 40, 120, 400, 1500), (5, 10, 14), [(1,), (0, 1, 2)]))
    for (n_words, percent, replacement_lengths), _ in product(cases, range(40)):
        line = " ".join(random_words(rng, n_words))
        texts.append(f"{line}\n{with_typos(rng, line, percent, replacement_lengths)}")
    megabyte_line = " ".join(random_words(rng, 150_000))
    texts.append(f"{megabyte_line}\n{with_typos(rng, megabyte_line, 10, (0, 1, 2))}")
    actual = to_records(
        find_repeated_lines(make_documents_df(spark, enumerate(texts))).drop("text"),
        "doc_id",
    )
    assert all(row["removed_lines"] in ([], [1]) for row in actual) and actual[-1][
        "removed_lines"
    ] == [1]
    recalls = np.reshape([row["n_removed"] for row in actual[:-1]], (-1, 40)).mean(
        axis=1
    )
    assert {case: recall for case, recall in zip(cases, recalls) if recall < 0.9} == {}


def test_removed_lines_match_brute_force_when_buckets_overflow(spark):
    rng = random.Random(14)
    templates = [random_words(rng, length) for length in (8, 20, 40, 150, 150, 150)]
    templates += [templates[-1]] * 4

    def random_line() -> str:
        words = rng.choice(templates)
        variants = [
            words,
            mutate_words(rng, words, rng.randint(1, 2)),
            rng.sample(words[:30], len(words[:30])),
        ]
        return " ".join(
            rng.choice([*variants, variants[1], random_words(rng, 9), ["--"], []])
        )

    long_line = random_words(rng, 5000)
    texts = ["\n".join(random_line() for _ in range(6)) for _ in range(150)]
    texts += [
        None,
        "",
        "Élan, vital!\r\nélan  vital",
        " ".join(long_line),
        " ".join(mutate_words(rng, long_line, 9)),
    ]
    rows = [*enumerate(texts), (None, texts[0]), (1, texts[1])]
    with without_broadcasts(spark), setting(spark, BUCKET_CAPACITY_CONF_KEY, "60"):
        actual = outcomes(find_repeated_lines(make_documents_df(spark, rows)))
    expected = brute_force_line_dedup([*texts, texts[0]])
    assert actual == [*expected[:2], *expected[1:]]
    assert expected[-2] == (1, [0], "")


def test_removes_similar_lines_regardless_of_simhash_distance(spark):
    # Synthetic data: lines with 10% of their words replaced, or with a typo in every third word.
    rng, pairs = random.Random(15), []
    for length in (10, 20, 52, 120) * 8:
        words, other_words = random_words(rng, length), random_words(rng, length)
        mistyped = [word if i % 3 else word + "x" for i, word in enumerate(other_words)]
        pairs += [
            (words, mutate_words(rng, words, length // 10)),
            (other_words, mistyped),
        ]
    texts = [" ".join(words) for pair in pairs for words in pair]
    simhashes = [reference_simhash(normalise_line(text)) for text in texts]
    assert (
        max(
            (left ^ right).bit_count()
            for left, right in zip(simhashes[::2], simhashes[1::2])
        )
        > 14
    )
    expected = brute_force_line_dedup(texts)
    assert sum(len(removed) for _, removed, _ in expected) > 60
    assert (
        outcomes(find_repeated_lines(make_documents_df(spark, enumerate(texts))))
        == expected
    )


def test_removal_preserves_all_rows_and_columns(spark):
    documents_df = make_documents_df(
        spark,
        [(2, "own\nShare this!\n\nend"), (1, "share this\n\nshare this"), (3, None)],
    )
    cleaned_df = remove_repeated_lines(documents_df)
    rows = to_records(cleaned_df, "doc_id")
    assert [row["text"] for row in rows] == ["share this\n", "own\n\nend", None]
    assert_same_columns(cleaned_df, documents_df, rows)


def test_empty_input_returns_no_rows(spark):
    assert find_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_data):
    texts = [
        row["text"] for row in to_records(read_documents(spark, small_data), "doc_id")
    ]
    assert outcomes(deduplicated_lines(spark, small_data)) == brute_force_line_dedup(
        texts
    )


def test_short_line_has_no_more_anchors_than_ngrams():
    (sketch,) = sketches(pa.array([b"short line"], pa.large_binary()), 85)
    assert 0 < np.count_nonzero(sketch["anchors"]) <= len("short line")


def test_line_replication_per_shuffle_does_not_grow_with_mask_count(spark, monkeypatch):
    original_cells = line_dedup._cells
    masks_per_shuffle = []

    def cells_spy(lines_df, masks, capacity):
        masks_per_shuffle.append(masks)
        return original_cells(lines_df, masks, capacity)

    monkeypatch.setattr(line_dedup, "_cells", cells_spy)
    documents_df = spark.range(2000).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    with setting(spark, BUCKET_CAPACITY_CONF_KEY, "6"):
        assert find_repeated_lines(documents_df).filter("n_removed > 0").isEmpty()
    assert sum(masks_per_shuffle, []) == build_block_masks(6, 2) and max(
        map(len, masks_per_shuffle)
    ) == len(build_block_masks(6, 1))
