"""Tests for the model jobs, using a few shallow trees on runs where the water flow drops before every trip."""

import json
from dataclasses import replace
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from stackwatch.models.classifier import FailureModel, ModelSpec
from stackwatch.operators.features import FeatureSet
from stackwatch.sources.tables import read_table
from stackwatch.streaming.safety import ModelWarnings
from tests.building import state
from tests.comparing import assert_same_rows

SMALL_MODEL_SPEC = ModelSpec(trees=3, depth=3)
FAULTS = ("pump_failure", "cell_dryout", "loose_bolt", "o2_blockage")


def compute_f1(predictions, labels) -> float:
    return 2 * (predictions & labels).sum() / (predictions.sum() + labels.sum())


def test_large_model_fit_is_independent_of_cluster_size(spark, monkeypatch):
    random_columns = {
        name: F.pmod(F.xxhash64("id", F.lit(name)), 100_003) / 7
        for name in ("a", "b", "c", "noise")
    }
    df = spark.range(70_000).selectExpr(
        "id", "id div 300 AS run_id", "double(id % 300) AS run_time"
    )
    df = df.withColumns(random_columns).withColumn(
        "time_to_failure", F.expr("(2 * a + b + noise) / 300")
    )
    models = []
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        models.append(
            FailureModel.fit(
                df.repartition(min(cores, 7)), ["a", "b", "c"], SMALL_MODEL_SPEC
            )
        )
    model_2_cores, model_64_cores = models
    assert (
        model_2_cores.scaling == model_64_cores.scaling
        and model_2_cores.ranked_features() == model_64_cores.ranked_features()
    )
    assert_same_rows(
        model_2_cores.outcomes(df, "id"), model_64_cores.outcomes(df, "id")
    )
    features_pdf = df.select("a", "b", "c").toPandas()
    assert model_2_cores.scaling.means + model_2_cores.scaling.scales == pytest.approx(
        [*features_pdf.mean(), *features_pdf.std(ddof=0)], rel=1e-12
    )


def test_default_hyperparameters_and_class_weights(spark):
    estimator = ModelSpec().estimator(1000)
    assert (
        estimator.getMaxIter(),
        estimator.getMaxDepth(),
        estimator.getStepSize(),
        estimator.getSeed(),
    ) == (100, 6, 0.1, 42)
    assert ModelSpec().horizon == 60 and ModelSpec().class_weights(20, 80) == (4, 1)
    assert ModelSpec("logistic_regression").class_weights(20, 80) == (2.5, 0.625)
    assert ModelSpec(balanced=False).class_weights(20, 80) == (1, 1)
