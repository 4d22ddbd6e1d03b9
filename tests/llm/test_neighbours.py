import math
from collections import defaultdict

import numpy as np
import pytest

from stackwatch.llm import neighbours
from stackwatch.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from stackwatch.llm.neighbours import IndexSettings, find_nearest_neighbours
from stackwatch.llm.queries import embedding_neighbours, read_corpus_table
from stackwatch.sources.scratch import materialize
from stackwatch.sources.tables import create_small_dataframe
from tests.building import to_records, setting


def make_vectors_df(spark, rows):
    records = [
        {"vec_id": vec_id, "embedding": vector, "score": "extra", "cell": "extra"}
        for vec_id, vector in rows
    ]
    return create_small_dataframe(
        spark,
        records,
        "vec_id long, embedding array<double>, score string, cell string",
    )


def validate_and_compute_recall(
    result_df, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Validate the ranks and scores, then return recall@k against the exact nearest neighbours."""
    rows_by_query, hits = defaultdict(list), 0
    for row in to_records(result_df, "query_id", "rank"):
        rows_by_query[row["query_id"]].append(row)
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and len(
            set(ids)
        ) == k
        assert [row["score"] for row in rows] == pytest.approx(
            scores[ids].tolist(), rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row["score"], row["vec_id"]))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / (k * len(rows_by_query))


def test_fast_transform_matches_hadamard_matrix():
    signs = np.array(
        [
            [(-1) ** (row & column).bit_count() for column in range(16)]
            for row in range(16)
        ]
    )
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), signs / 4)


def test_probes_match_buckets_meeting_affinity_threshold():
    queries = np.random.default_rng(1).normal(size=(20, 12))
    hasher = CrossPolytopeHash.random(12, tables=1, buckets=256, seed=1)
    first, second = hasher.closeness(queries, 0)
    affinity = (first[:, :, None] + second[:, None, :]).reshape(20, 256)
    expected_mask = (affinity >= 0.6) | (
        np.arange(256) == hasher.buckets(queries, 0)[:, None]
    )
    assert sorted(zip(*hasher.probes(queries, 0, 0.6))) == sorted(
        zip(*np.nonzero(expected_mask))
    )
    assert expected_mask.mean() < 0.1


def test_recall_with_varying_norms_and_many_exact_and_near_duplicates(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(6000, 24)) * rng.uniform(0.3, 3, (6000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = vectors[1] + rng.normal(size=(1000, 24)) / 100
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))
    settings = IndexSettings(cell_bytes=100_000, sample_queries=150)
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 11 = 0"), vectors_df, 10, settings
    )
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 6000, 11), 10) >= 0.9
    )


def test_candidate_count_is_bounded_with_duplicate_queries_and_many_partitions(
    spark, monkeypatch
):
    vectors = np.random.default_rng(3).normal(size=(6000, 16))
    candidate_counts = []
    original_best = neighbours._best
    vectors[::3] = vectors[0]
    vectors_df = make_vectors_df(spark, enumerate(vectors.tolist()))

    def best_spy(scored_df, k):
        candidate_counts.append((scored_df := materialize(scored_df)).count())
        return original_best(scored_df, k)

    monkeypatch.setattr(neighbours, "_best", best_spy)
    with setting(spark, "spark.sql.shuffle.partitions", "211"):
        result_df = find_nearest_neighbours(
            vectors_df.filter("vec_id % 10 = 0"), vectors_df, 10
        )
    assert (
        validate_and_compute_recall(result_df, vectors, range(0, 6000, 10), 10) >= 0.9
    )
    assert sum(candidate_counts) < 20 * result_df.count()


def test_returns_all_candidates_when_fewer_than_k_and_ignores_invalid_rows(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-2.0, 0.0]),
        (2, [3.0]),
        (3, [3.0, 5.0]),
        (3, [3.0, 5.0]),
        (4, [1.0, 0.0]),
    ]
    invalid_rows = [
        (5, None),
        (6, []),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *invalid_rows, (None, [9.0, 9.0])]
    )
    actual = to_records(
        find_nearest_neighbours(
            vectors_df.filter("vec_id = 0 OR vec_id > 4"), vectors_df
        ),
        "rank",
    )
    assert [tuple(row.values()) for row in actual] == [
        (0, 1, 2, 3.0),
        (0, 2, 3, 3.0),
        (0, 3, 4, 1.0),
        (0, 4, 1, -2.0),
    ]


def test_empty_input_returns_no_neighbours(spark):
    assert (
        find_nearest_neighbours(
            make_vectors_df(spark, []), make_vectors_df(spark, [])
        ).count()
        == 0
    )


def test_query_meets_recall_target(spark, data):
    vectors = np.array(
        [
            row["embedding"]
            for row in to_records(
                read_corpus_table(spark, data, "embeddings"), "vec_id"
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            embedding_neighbours(spark, data), vectors, range(0, len(vectors), 20), 20
        )
        >= 0.9
    )
