import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwatch.llm.mixing import Mixture, get_shard_blocks, allocate_word_targets
from stackwatch.llm.queries import cyclic_source_weights, read_documents, source_mix
from tests.building import to_records, setting
from tests.llm.corpora import (
    assert_same_columns,
    make_documents_df,
    without_broadcasts,
    split_words,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    assert allocate_word_targets([100, 100], [1, 3], 200, 3).tolist() == [50, 150]
    assert allocate_word_targets(
        [770, 220, 10], [1, 2, 3], 1000, 3
    ).tolist() == pytest.approx([970 / 3, 1940 / 3, 30])
    assert allocate_word_targets([850, 140, 10], [1, 2, 3], 1000, 3).tolist() == [
        550,
        420,
        30,
    ]
    assert allocate_word_targets([0, 0], [1, 2], 0, 3).tolist() == [0, 0]


@pytest.mark.parametrize("n_shards", [1, 7, 64, 3000])
def test_blocks_are_assigned_exactly_once_and_balanced_across_shards(n_shards):
    quotas = np.array([1500, 0, 1, 333, 64])
    blocks_by_shard = [
        list(zip(*get_shard_blocks(quotas, n_shards, shard, 5)))
        for shard in range(n_shards)
    ]
    expected = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(block for blocks in blocks_by_shard for block in blocks) == expected
    assert max(map(len, blocks_by_shard)) - min(map(len, blocks_by_shard)) <= 1


def test_source_block_count_per_shard_is_hypergeometric():
    counts = [
        np.count_nonzero(get_shard_blocks(np.array([300, 700]), 10, 6, seed)[0] == 0)
        for seed in range(600)
    ]
    assert np.mean(counts) == pytest.approx(30, abs=0.6)
    assert np.var(counts) == pytest.approx(100 * 0.3 * 0.7 * 900 / 999, rel=0.2)


def test_mixture_with_edge_case_rows_meets_targets_and_matches_report(spark):
    rng = random.Random(2)
    sources = ["hot"] * 700 + ["B"] * 200 + ["é"] * 8 + [None] * 150
    rows = [
        (doc_id, "w \n" * rng.randint(1, 80), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [
        (None, "no id", "B"),
        (-1, None, "B"),
        (-2, " ", "wordless"),
        rows[0],
        (-3, "w " * 3000, "hot"),
    ]
    documents_df = make_documents_df(spark, rows)
    weights = cyclic_source_weights(documents_df)
    assert list(weights.items()) == [
        ("B", 1),
        ("hot", 2),
        ("wordless", 3),
        ("é", 1),
        (None, 2),
    ]
    report = (
        Mixture.plan(documents_df, weights)
        .report(4)
        .toPandas()
        .fillna({"source": "none"})
    )
    assert sorted(report["size"]) == sorted(
        len(split_words(text)) for _, text, _ in rows
    )
    assert (report["taken"] <= 3 * report["size"]).all()
    totals = report.groupby("source").agg(
        {"taken": "sum", "target": "max", "size": "sum", "source_size": "max"}
    )
    assert (totals["size"] == totals["source_size"]).all()
    assert totals["target"].sum() == pytest.approx(report["size"].sum())
    assert (
        totals.loc["é", "target"]
        == totals.loc["é", "taken"]
        == 3 * totals.loc["é", "size"]
    )
    assert (abs(totals["taken"] - totals["target"]) <= 0.005 * totals["target"]).all()

    with without_broadcasts(spark):
        mixed_df = Mixture.plan(documents_df.repartition(5), weights).shards(4)
        sharded_rows = to_records(mixed_df.withColumn("shard", F.spark_partition_id()))
    assert_same_columns(mixed_df, documents_df, sharded_rows)
    reported_shards = (
        report.fillna({"doc_id": -9}).explode("shards").dropna(subset="shards")
    )
    doc_shard_counts = Counter(
        (-9 if row["doc_id"] is None else row["doc_id"], row["shard"])
        for row in sharded_rows
    )
    assert doc_shard_counts == Counter(
        zip(reported_shards["doc_id"], reported_shards["shards"])
    )
    assert (
        sum(
            row["source"] != next_row["source"]
            for row, next_row in zip(sharded_rows, sharded_rows[1:])
        )
        > len(sharded_rows) / 2
    )


def test_shard_count_depends_on_mixture_size_not_shuffle_partitions(spark):
    documents_df = make_documents_df(
        spark, [(i, "w " * (1 + i % 9), "ab"[i % 2]) for i in range(200)]
    )
    mixture = Mixture.plan(documents_df, {"a": 1, "b": 2})
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        few_partitions_report = (
            Mixture.plan(documents_df, {"a": 1, "b": 2}).report().toArrow()
        )
    assert few_partitions_report.sort_by("doc_id").to_pylist() == to_records(
        mixture.report(), "doc_id"
    )
    assert replace(mixture, _targets=np.array([4e11, 6e11])).default_shards == 20_000


def test_empty_input_returns_empty_mixture(spark):
    mixture = Mixture.plan(make_documents_df(spark, []), {})
    assert mixture.shards().count() == mixture.report().count() == 0


def test_query_meets_source_targets_within_tolerance(spark, data):
    totals = (
        source_mix(spark, data)
        .groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"))
        .collect()
    )
    assert all(row.taken == pytest.approx(row.target, rel=0.02) for row in totals)


def test_query_matches_brute_force_sizes_and_targets(spark, data):
    documents = to_records(read_documents(spark, data), "doc_id")
    actual = to_records(source_mix(spark, data), "doc_id")
    sizes = [len(split_words(row["text"])) for row in documents]
    totals = Counter()
    for document, size in zip(documents, sizes):
        totals[document["source"]] += size
    weights = {
        name: 1 + i % 3
        for i, name in enumerate(sorted(totals, key=lambda name: (name is None, name)))
    }
    # Binary search for the words per unit of weight at which the capped targets sum to the corpus size.
    low, high = 0, sum(sizes)
    for _ in range(100):
        mid = (low + high) / 2
        targets = {name: min(mid * weights[name], 3 * totals[name]) for name in totals}
        low, high = (mid, high) if sum(targets.values()) < sum(sizes) else (low, mid)

    sampled_words = Counter()
    for document, size, row in zip(documents, sizes, actual, strict=True):
        source = document["source"]
        assert (row["size"], row["source_size"]) == (size, totals[source])
        assert row["target"] == pytest.approx(targets[source])
        epochs = targets[source] // totals[source]
        assert row["taken"] in (epochs * size, min(3, epochs + 1) * size)
        sampled_words[source] += row["taken"]
    assert dict(sampled_words) == pytest.approx(targets, rel=0.02)
