"""Check corpus queries against their reference SQL, for those that can be expressed in SQL."""

import random

import pytest

from stackwatch.llm import sql
from stackwatch.llm.queries import (
    benchmark_overlap,
    benchmark_search,
    jaccard_components,
    repeated_bytes,
)
from tests.building import write_parquet
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpora import random_words, mutate_words


@pytest.fixture
def odd_corpus(tmp_path) -> str:
    rng = random.Random(21)
    variants = [random_words(rng, 80)]
    for _ in range(5):
        variants.append(mutate_words(rng, variants[-1], 1))
    texts = [
        *map(" ".join, reversed(variants)),
        None,
        "",
        " \n",
        "Two Words",
        "two\twords",
        "É é",
    ]
    documents = [
        *enumerate(texts),
        (None, texts[0]),
        (None, "no id"),
        (3, texts[3]),
        (3, "another text"),
    ]
    items = [
        (10, " ".join(variants[0][:30])),
        (9, " ".join(variants[0][20:])),
        (None, "two, words"),
        (2, None),
        (2, "é"),
    ]
    for table, id_column, rows in (
        ("documents", "doc_id", documents),
        ("benchmark", "item_id", items),
    ):
        records = [{id_column: row_id, "text": text} for row_id, text in rows]
        write_parquet(
            tmp_path / f"{table}.parquet", records, f"{id_column} long, text string"
        )
    return str(tmp_path)


@pytest.mark.parametrize("tables", ["data", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (benchmark_overlap, sql.BENCHMARK_OVERLAP),
        (jaccard_components, sql.JACCARD_COMPONENTS),
        (repeated_bytes, sql.REPEATED_BYTES),
        (benchmark_search, sql.BENCHMARK_SEARCH),
    ],
    ids=[
        "benchmark_overlap",
        "jaccard_components",
        "repeated_bytes",
        "benchmark_search",
    ],
)
def test_query_matches_reference_sql(request, spark, query, statement, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(query(spark, data_dir), run_sql(statement, data_dir))
