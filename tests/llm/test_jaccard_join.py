import random
from collections import Counter
from itertools import combinations

import pytest

from stackwatch.llm.jaccard_join import (
    JaccardSettings,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from stackwatch.llm.pivot_regions import TASK_WEIGHT_CONF_KEY, RegionJoin
from stackwatch.llm.plumbing import prepare_workers
from stackwatch.llm.queries import jaccard_components, read_documents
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
from tests.test_retries import with_task_failures


def make_shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def links_of(sets: list[set], threshold_percent: int) -> dict[tuple[int, int], float]:
    candidate_pairs = (
        (left, right, len(sets[left] & sets[right]))
        for left, right in combinations(range(len(sets)), 2)
        if 100 * min(len(sets[left]), len(sets[right]))
        >= threshold_percent * max(len(sets[left]), len(sets[right]), 1)
    )
    return {
        (left, right): intersection / union
        for left, right, intersection in candidate_pairs
        if 100 * intersection
        >= threshold_percent
        * (union := len(sets[left]) + len(sets[right]) - intersection)
    }


def brute_force_groups(rows: list[tuple], settings: JaccardSettings) -> Counter:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0]))
    shingle_sets = [make_shingles(text, settings.shingle_words) for _, text in rows]
    roots = smallest_reachable(len(rows), links_of(shingle_sets, settings.percent))
    return Counter(
        (row[0], len(shingles), rows[root][0], roots.count(root))
        for row, shingles, root in zip(rows, shingle_sets, roots)
    )


def make_near_duplicate_rows() -> list[tuple]:
    """Generate a dense cluster with outliers, a chain of overlapping texts, boilerplate texts and unrelated texts."""
    rng = random.Random(8)
    base_words, chain_words, *snippets = (
        random_words(rng, length) for length in (100, 900, *[9] * 7)
    )
    texts = [
        mutate_words(rng, base_words, rng.choice([0, 1, 1, 1, 2, 3, 4]))
        for _ in range(200)
    ]
    texts += [
        chain_words[start : start + 80] for start in sorted(rng.sample(range(800), 200))
    ]
    texts += [
        [word for snippet in snippets if rng.random() < 0.7 for word in snippet]
        for _ in range(80)
    ]
    texts += [random_words(rng, rng.randint(1, 40)) for _ in range(50)]
    return list(zip(rng.sample(range(len(texts)), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("task_weight", ["1000000", "40000"])
def test_pivot_recursion_alone_finds_all_similar_pairs(spark, task_weight):
    rng = random.Random(9)
    shingle_sets = [
        set(range(start := rng.randrange(150), start + rng.randint(20, 40)))
        for _ in range(300)
    ]
    rows = [
        (0, node, 0, sorted(shingles)) for node, shingles in enumerate(shingle_sets)
    ]
    members_df = spark.createDataFrame(
        rows, "region long, node long, oddness long, shingles array<long>"
    )
    prepare_workers(spark)
    with setting(spark, TASK_WEIGHT_CONF_KEY, task_weight):
        edges = RegionJoin(80, spanning=False).links(members_df).collect()
    assert {tuple(sorted(edge[:2])): edge.similarity for edge in edges} == links_of(
        shingle_sets, 80
    )


def test_groups_match_brute_force_when_regions_exceed_task_weight(spark):
    rng = random.Random(10)
    long_text = random_words(rng, 30_000)
    threshold_text = random_words(rng, 23)
    rows = make_near_duplicate_rows() + [
        (1000, None),
        (1001, ""),
        (1002, " \n"),
        (1003, "Two words"),
        (1004, "two\tWORDS"),
    ]
    rows += [
        (1005, "É"),
        (1006, "é"),
        (1010, " ".join(long_text)),
        (1011, " ".join(mutate_words(rng, long_text, 99))),
    ]
    rows += [
        (1020, " ".join(threshold_text)),
        (1021, " ".join(threshold_text[:20])),
        (1022, " ".join(threshold_text[4:])),
    ]
    rows += [
        (None, "two words"),
        (None, "nobody's text"),
        (1003, "the same id on another text"),
        rows[0],
        (1000, None),
    ]
    with without_broadcasts(spark), setting(spark, TASK_WEIGHT_CONF_KEY, "30000"):
        actual = find_near_duplicate_groups(
            make_documents_df(spark, rows), JaccardSettings(4, 85)
        ).collect()
    assert Counter(map(tuple, actual)) == brute_force_groups(
        rows, JaccardSettings(4, 85)
    )
    assert {row.doc_id for row in actual if row.component_id == 1020} == {1020, 1021}


def test_pairs_cover_distinct_sets_and_link_exact_duplicates_to_first_occurrence(spark):
    rows = sorted(make_near_duplicate_rows())
    shingle_sets = [make_shingles(text, 5) for _, text in rows]
    first_occurrences = [shingle_sets.index(shingles) for shingles in shingle_sets]
    expected = [
        (later, earlier, similarity)
        for (earlier, later), similarity in links_of(shingle_sets, 80).items()
        if first_occurrences[earlier] == earlier
        and first_occurrences[later] in (earlier, later)
    ]
    assert sorted(
        map(tuple, find_similar_pairs(make_documents_df(spark, rows)).collect())
    ) == sorted(expected)


def test_keeps_one_row_per_group_despite_task_failures(spark):
    text = " ".join(random_words(random.Random(11), 60))
    rows = [
        (3, text),
        (2, f"{text} more"),
        (2, f"{text} more"),
        (None, text),
        (4, "other"),
        (5, None),
        (6, ""),
    ]
    documents_df = make_documents_df(spark, rows).withColumnRenamed("a.b", "ab")
    deduplicated_df = drop_near_duplicates(
        with_task_failures(documents_df).withColumnRenamed("ab", "a.b")
    )
    records = to_records(deduplicated_df, "doc_id")
    assert [row["doc_id"] for row in records] == [2, 4, 5, 6]
    assert_same_columns(deduplicated_df, make_documents_df(spark, rows), records)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_jaccard_components_query_matches_brute_force(spark, data):
    rows = [
        (row["doc_id"], row["text"]) for row in to_records(read_documents(spark, data))
    ]
    actual = Counter(map(tuple, jaccard_components(spark, data).collect()))
    assert actual == brute_force_groups(rows, JaccardSettings(4, 85))
