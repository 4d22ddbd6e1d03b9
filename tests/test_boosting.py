"""Tests for gradient-boosted trees on large training sets, compared with MLlib on synthetic data."""

import pickle
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.models import boosting
from stackwatch.models.classifier import (
    SMALL_SET_SETTING,
    FailureModel,
    ModelSpec,
    TrainingSet,
)
from stackwatch.schemas import MEASUREMENTS
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import checkpoint_root
from tests.building import setting

FEATURE_COLUMNS = ["a", "b", "steps", "gaps", "stuck", "absent"]


def make_synthetic_df(spark, n_rows: int) -> DataFrame:
    random_columns = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), 100_003) / 7
        for name in ("a", "b", "c", "noise")
    }
    df = spark.range(n_rows).withColumns(random_columns)
    return df.selectExpr(
        *(
            "id",
            "id div 300 AS run_id",
            "double(id % 300) AS run_time",
            "a",
            "b",
            "double(id % 5) AS steps",
        ),
        *("if(id % 9 = 0, NULL, c) AS gaps", "2.5D AS stuck", "double(NULL) AS absent"),
        "(2 * a + b + c + noise) / 400 + id % 5 AS time_to_failure",
    )


def predict_probabilities(model: FailureModel, df: DataFrame) -> np.ndarray:
    return (
        model.score(df)
        .select("id", "pred_proba")
        .toArrow()
        .sort_by("id")["pred_proba"]
        .to_numpy()
    )


@pytest.mark.parametrize("balanced", [True, False])
def test_large_set_training_matches_mllib(spark, balanced, tmp_path, monkeypatch):
    df = make_synthetic_df(spark, 3001)
    spec = ModelSpec(trees=5, depth=4, balanced=balanced)
    expected = FailureModel.fit(df, FEATURE_COLUMNS, spec)
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("a large set was fitted row by row"),
    )
    with setting(spark, SMALL_SET_SETTING, "100"):
        FailureModel.fit(df, FEATURE_COLUMNS, spec).save(spark, f"{tmp_path}/model")
    model = FailureModel.load(spark, f"{tmp_path}/model")
    assert predict_probabilities(model, df) == pytest.approx(
        predict_probabilities(expected, df), abs=1e-7
    )
    assert dict(model.ranked_features()) == pytest.approx(
        dict(expected.ranked_features()), abs=1e-6
    )


def test_large_set_training_is_independent_of_partitioning(spark):
    df = make_synthetic_df(spark, 140_000)
    spec = ModelSpec(trees=3, depth=3)
    model_a, model_b = (
        FailureModel.fit(df.repartition(n_partitions), FEATURE_COLUMNS, spec)
        for n_partitions in (2, 7)
    )
    assert model_a.ranked_features() == model_b.ranked_features()
    assert (
        predict_probabilities(model_a, df) == predict_probabilities(model_b, df)
    ).all()


def test_large_training_set_is_not_checkpointed(spark):
    checkpoint_root(spark)
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    files_before = set(checkpoint_dir.rglob("part-*"))
    training_set = TrainingSet.of(make_synthetic_df(spark, 140_000), FEATURE_COLUMNS)
    assert (
        training_set.n_rows == 140_000
        and set(checkpoint_dir.rglob("part-*")) <= files_before
    )


def test_batch_scoring_matches_mllib_probabilities(spark, monkeypatch):
    model = FailureModel.fit(
        make_synthetic_df(spark, 400), FEATURE_COLUMNS, ModelSpec(trees=4)
    )
    df = make_synthetic_df(spark, 2000).withColumn(
        "a", F.expr("if(id % 50 = 0, double('NaN'), a)")
    )
    mllib_df = model.classifier.transform(
        df.withColumn("_inputs", array_to_vector(model.scaling.filled_array()))
    )
    expected = [
        row[0]
        for row in mllib_df.orderBy("id")
        .select(vector_to_array(F.col("_probability"))[1])
        .collect()
    ]
    monkeypatch.setattr(
        type(model.classifier),
        "transform",
        lambda *_: pytest.fail("rows were scored one by one"),
    )
    assert predict_probabilities(model, df) == pytest.approx(expected, abs=1e-14)


def test_mounted_storage_transfers_at_most_margins_to_python_and_yields_same_trees(
    spark, monkeypatch
):
    df = make_synthetic_df(spark, 700_000)
    spec = ModelSpec(trees=2, depth=3)
    serialized_sizes = []
    original_grow = boosting._grow

    def grow_spy(blocks, *args):
        serialized_sizes.append(blocks.map(pickle.dumps).map(len).sum())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    training_set = TrainingSet.of(df, FEATURE_COLUMNS)
    mounted_model = training_set.fit(spec)
    assert max(serialized_sizes) < 8.1 * 700_000
    assert not list(Path(urlparse(checkpoint_root(spark)).path).rglob("*.bins"))
    monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    cached_model = training_set.fit(spec)
    assert max(serialized_sizes) > 12 * 700_000
    assert (
        mounted_model.classifier.toDebugString.splitlines()[1:]
        == cached_model.classifier.toDebugString.splitlines()[1:]
    )


@pytest.mark.parametrize(
    ("n_rows", "margin"), [(50, 0.3), (20_000, -1.2), (2**18 - 1, -40.0)]
)
def test_packed_bin_histograms_are_exact_up_to_max_block_size_and_residual(
    n_rows, margin
):
    bins = (
        np.random.default_rng(1)
        .integers(0, [[32], [1], [32], [5]], (4, n_rows))
        .astype(np.uint16)
    )
    block = (
        1,
        np.array([bins[0] | bins[1] << 5 | bins[2] << 10, bins[3]]),
        np.full(n_rows, margin),
    )
    splits = np.zeros(4, int), np.full(4, 32, np.uint8), 0
    ((counts, residuals),) = next(
        boosting._compute_histograms([block], splits, np.array([1]), 4)
    )
    expected = np.array(
        [np.bincount(feature_bins, minlength=32) for feature_bins in bins]
    )
    assert not counts[0].any() and (counts[1] == expected).all()
    assert (residuals[1] == expected * round(2**28 / (1 + np.exp(2 * margin)))).all()


def with_read_counter(df: DataFrame, column_name: str):
    """Return an instrumented DataFrame and an accumulator counting the values read from the given column."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read(value: float) -> float:
        read_count.add(1)
        return value

    return (
        df.withColumn(
            column_name, F.udf(count_read, "double", useArrow=False)(column_name)
        ),
        read_count,
    )


def test_scoring_reads_only_features_used_in_splits(spark):
    df = make_synthetic_df(spark, 400)
    model = FailureModel.fit(df, FEATURE_COLUMNS, ModelSpec(trees=2, depth=2))
    instrumented_df, read_count = with_read_counter(df, "stuck")
    assert (
        predict_probabilities(model, instrumented_df)
        == predict_probabilities(model, df)
    ).all() and read_count.value == 0


def test_margins_are_cached_deserialized(spark, monkeypatch):
    storage_levels, original_grow = [], boosting._grow

    def grow_spy(blocks, *args):
        storage_levels.append(blocks.getStorageLevel())
        return original_grow(blocks, *args)

    monkeypatch.setattr(boosting, "_grow", grow_spy)
    with setting(spark, SMALL_SET_SETTING, "100"):
        FailureModel.fit(
            make_synthetic_df(spark, 400), FEATURE_COLUMNS, ModelSpec(trees=2, depth=1)
        )
    assert [(level.deserialized, level.useDisk) for level in storage_levels] == [
        (True, True)
    ] * 2


def test_tree_growth_transfers_no_rows_to_python_and_recomputes_evicted_blocks(
    spark, monkeypatch
):
    training_set = TrainingSet.of(make_synthetic_df(spark, 140_000), FEATURE_COLUMNS)
    spec = ModelSpec(trees=4, depth=2)
    expected = training_set.fit(spec)
    serialized_sizes = []
    margin_dir_counts = []
    original_grow = boosting._grow

    def grow_after_eviction(blocks, *args):
        serialized_sizes.append(blocks.map(pickle.dumps).map(len).sum())
        blocks._jrdd.unpersist(True)
        tree = original_grow(blocks, *args)
        margin_dir_counts.append(
            len(
                {
                    file.parent
                    for file in Path(urlparse(checkpoint_root(spark)).path).rglob(
                        "*.margins"
                    )
                }
            )
        )
        return tree

    monkeypatch.setattr(boosting, "_grow", grow_after_eviction)
    model = training_set.fit(spec)
    assert max(serialized_sizes) < 140_000 and margin_dir_counts == [1, 2, 2, 2]
    assert (
        model.classifier.toDebugString.splitlines()[1:]
        == expected.classifier.toDebugString.splitlines()[1:]
    )
