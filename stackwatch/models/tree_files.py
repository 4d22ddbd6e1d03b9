"""Convert fitted models to MLlib models via its persistence format, so they score, save and load natively."""

import json
import math
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from stackwatch.models.boosting import Tree
from stackwatch.sources.scratch import releasing_scratch, scratch_folder
from stackwatch.sources.tables import create_small_dataframe

_TREES_SCHEMA = "treeID int, metadata string, weights double"
_NODES_SCHEMA = """treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>,
    rawCount: bigint, gain: double, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


@releasing_scratch()
def as_mllib_model(
    spark: SparkSession,
    settings: GBTClassifier,
    trees: Sequence[Tree],
    weights: Sequence[float],
    edges: Sequence[np.ndarray],
) -> GBTClassificationModel:
    """Build an MLlib GBT model with the params of ``settings``, using each feature's ``edges`` as split thresholds."""
    build_metadata = partial(_build_metadata, spark)
    folder = scratch_folder(spark)
    sizes = {"numFeatures": len(edges), "numTrees": len(trees)}
    parameters = {
        parameter.name: value for parameter, value in settings.extractParamMap().items()
    }
    model_metadata = build_metadata(
        "classification.GBTClassificationModel", parameters, **sizes
    )
    tree_metadata = [
        {
            "treeID": tree_id,
            "metadata": build_metadata("regression.DecisionTreeRegressionModel", {}),
            "weights": weight,
        }
        for tree_id, weight in enumerate(weights)
    ]
    nodes = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _build_node_records(tree, edges)
    ]
    create_small_dataframe(spark, [{"value": model_metadata}], "value string").coalesce(
        1
    ).write.text(f"{folder}/metadata")
    create_small_dataframe(spark, tree_metadata, _TREES_SCHEMA).write.parquet(
        f"{folder}/treesMetadata"
    )
    create_small_dataframe(spark, nodes, _NODES_SCHEMA).write.parquet(f"{folder}/data")
    return GBTClassificationModel.read().session(spark).load(folder)


@releasing_scratch()
def as_mllib_linear_model(
    spark: SparkSession,
    settings: LogisticRegression,
    coefficients: Sequence[float],
    intercept: float,
) -> LogisticRegressionModel:
    """Build an MLlib binary logistic regression model with the params of ``settings``."""
    folder = scratch_folder(spark)
    n_features = len(coefficients)
    parameters = {
        parameter.name: value for parameter, value in settings.extractParamMap().items()
    }
    model_metadata = _build_metadata(
        spark, "classification.LogisticRegressionModel", parameters
    )
    model_row = (
        2,
        n_features,
        DenseVector([intercept]),
        DenseMatrix(1, n_features, coefficients, True),
        False,
    )
    columns = [
        "numClasses",
        "numFeatures",
        "interceptVector",
        "coefficientMatrix",
        "isMultinomial",
    ]
    model_df = spark.createDataFrame([model_row], columns).withColumns(
        {name: F.col(name).cast("int") for name in columns[:2]}
    )
    create_small_dataframe(spark, [{"value": model_metadata}], "value string").coalesce(
        1
    ).write.text(f"{folder}/metadata")
    model_df.coalesce(1).write.parquet(f"{folder}/data")
    return LogisticRegressionModel.read().session(spark).load(folder)


def _build_metadata(
    spark: SparkSession, kind: str, parameters: dict, **sizes: int
) -> str:
    header = {
        "class": f"org.apache.spark.ml.{kind}",
        "uid": uuid.uuid4().hex,
        "sparkVersion": spark.version,
    }
    return json.dumps(
        {
            **header,
            "timestamp": 0,
            "paramMap": parameters,
            "defaultParamMap": {},
            **sizes,
        }
    )


def _build_node_records(tree: Tree, edges: Sequence[np.ndarray]) -> Iterator[dict]:
    """Yield an MLlib record per node. Impurity is left as NaN, since scoring and feature importances do not use it."""
    node_ids = {
        node: node_id
        for node_id, node in enumerate(np.flatnonzero(tree.n_rows).tolist())
    }
    for node, node_id in node_ids.items():
        feature, last_bin, value, gain, weight, n_rows = (
            field[node].item() for field in tree
        )
        threshold = [float(edges[feature][last_bin])] if gain else []
        split = {
            "featureIndex": feature if gain else -1,
            "leftCategoriesOrThreshold": threshold,
            "numCategories": -1,
        }
        yield {
            "id": node_id,
            "prediction": value,
            "impurity": math.nan,
            "impurityStats": [weight, weight * value, math.nan],
            "rawCount": n_rows,
            "gain": gain or -1.0,
            "leftChild": node_ids.get(2 * node, -1),
            "rightChild": node_ids.get(2 * node + 1, -1),
            "split": split,
        }
