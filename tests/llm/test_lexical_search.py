import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stackwatch.llm.lexical_search import SignatureIndex
from stackwatch.llm.signature_blocks import (
    BlockSearch,
    Queries,
    BM25Ranking,
    build_block,
)
from stackwatch.sources.tables import create_small_dataframe
from tests.building import to_records
from tests.llm.corpora import make_documents_df, random_words, split_words

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_skewed_texts(
    rng: random.Random, vocabulary: list[str], count: int, max_words: int
) -> list[str]:
    weights = [1 / rank for rank in range(1, len(vocabulary) + 1)]
    return [
        " ".join(rng.choices(vocabulary, weights, k=rng.randint(1, max_words)))
        for _ in range(count)
    ]


def make_items_df(spark, rows):
    records = [
        {"item_id": item_id, "text": text, "rank": 0, "terms": 0}
        for item_id, text in rows
    ]
    return create_small_dataframe(
        spark, records, "item_id string, text string, rank int, terms int"
    )


def brute_force_bm25(
    documents: list[tuple], items: list[tuple], k: int, k1: int = 20, b: int = 50
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text in documents
        if (term_freqs := Counter(split_words(text, TERM_PATTERN)))
    ]
    n_documents = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    terms_by_item = defaultdict(set)
    results = []
    for item_id, text in items:
        terms_by_item[item_id].update(split_words(text, TERM_PATTERN))

    def score(term_freqs: Counter, query_terms: set[str]) -> int:
        length_norm = k1 * (100 - b + b * term_freqs.total() * n_documents // n_terms)
        return sum(
            math.floor(
                1000 * math.log((2 * n_documents + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term in query_terms & term_freqs.keys()
        )

    for item_id, query_terms in terms_by_item.items():
        top_k = sorted(
            (-score(term_freqs, query_terms), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return sorted(results, key=repr)


def outcomes(result_df) -> list[tuple]:
    return sorted((tuple(row.values()) for row in to_records(result_df)), key=repr)


def test_upper_bounds_never_underestimate_scores_and_prune_most_documents():
    rng = random.Random(9)
    vocabulary = random_words(rng, 5000)
    texts = make_skewed_texts(rng, vocabulary, 1000, 300)
    query_texts = make_skewed_texts(rng, vocabulary, 60, 40)
    block = build_block(pa.array(range(1000)), pa.array(texts))
    queries = Queries.of(
        pa.array([sorted(set(text.encode().split())) for text in query_texts])
    )
    length_norms = BM25Ranking().dampings(
        block["lengths"].tolist(), 1000, int(block["lengths"].sum())
    )
    search = BlockSearch(
        block,
        length_norms,
        queries,
        np.array([rng.randint(0, 9000) for _ in queries.terms]),
    )
    bounds = search.upper_bounds()
    scores = search.exact_hits(*np.nonzero(np.ones(bounds.shape)))["score"].reshape(
        bounds.shape
    )
    assert (bounds >= scores).all()
    assert (bounds >= np.maximum(np.sort(scores)[:, -10, None], 1)).mean() < 0.05


@pytest.mark.parametrize(
    ("k", "ranking"), [(7, BM25Ranking()), (1, BM25Ranking(k1_tenths=0, b_percent=100))]
)
def test_search_matches_brute_force_across_blocks_rounds_and_query_batches(
    spark, k, ranking
):
    rng = random.Random(10)
    vocabulary = random_words(rng, 800)
    texts = (
        make_skewed_texts(rng, vocabulary, 600, 80) + ["a crowd of equal copies"] * 300
    )
    texts += [
        None,
        "",
        "?!",
        "MiXed_case É é",
        " ".join(rng.choices(vocabulary, k=100_000)),
        "spam " * 70_000,
    ]
    rng.shuffle(texts)
    documents = [
        *enumerate(texts, -9),
        (None, "a crowd of equal copies"),
        (None, "nameless"),
        *[(5000, "twice")] * 2,
    ]
    items = [
        (str(item_id), text)
        for item_id, text in enumerate(make_skewed_texts(rng, vocabulary, 20, 12))
    ]
    items += [
        ("tie", "Crowd, crowd"),
        ("both", "twice"),
        ("both", "nameless spam"),
        (None, "mixed É"),
    ]
    items += [("null", None), ("empty", ""), ("unknown", "zzzzzzzzzzzz")]
    index = SignatureIndex.build(make_documents_df(spark, documents), block_bytes=900)
    assert index.n_blocks > 128
    actual = outcomes(
        index.search(make_items_df(spark, items), k, ranking, lot_queries=15)
    )
    assert actual == brute_force_bm25(
        documents, items, k, ranking.k1_tenths, ranking.b_percent
    )


def test_saved_index_can_be_reopened_and_searched(spark, tmp_path):
    documents = [(1, "dry cells"), (2, "wet cells and wet pumps"), (3, "valves")]
    items = [("q", "wet cells")]
    SignatureIndex.build(make_documents_df(spark, documents), f"{tmp_path}/index")
    hits_df = SignatureIndex.open(spark, f"{tmp_path}/index").search(
        make_items_df(spark, items)
    )
    assert outcomes(hits_df) == brute_force_bm25(documents, items, 50)


def test_empty_inputs_return_no_hits(spark):
    assert (
        SignatureIndex.build(make_documents_df(spark, []))
        .search(make_items_df(spark, [("q", "cells")]))
        .count()
        == 0
    )
    assert (
        SignatureIndex.build(make_documents_df(spark, [(1, "cells")]))
        .search(make_items_df(spark, []))
        .count()
        == 0
    )
