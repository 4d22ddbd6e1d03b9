"""Vectorized batch scoring for boosted trees, which is faster than traversing every tree row by row."""

import re
import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.models.boosting import MAX_DEPTH, N_BINS, assign_bins
from stackwatch.operators.scaling import Scaling

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# MLlib's debug string lists each tree's nodes in preorder, with numbers at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


class TreeArrays(NamedTuple):
    """Per-feature split thresholds (``edges``) and per-tree ``boosting.Tree`` node arrays with weighted leaf values."""

    edges: list[np.ndarray]
    feature: np.ndarray
    last_bin: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> "TreeArrays | None":
        """Parse a model's trees. Return None if they are too deep, use too many bins or have categorical splits."""
        depth = model.getMaxDepth()
        debug_string = model.toDebugString
        if depth > MAX_DEPTH or model.getMaxBins() > N_BINS or " in {" in debug_string:
            return None
        weights = model.treeWeights
        node_matches = _NODE_PATTERN.finditer(debug_string)
        shape = len(weights), 2 ** (depth + 1)
        feature = np.full(shape, -1)
        threshold = np.zeros(shape)
        value = np.zeros(shape)
        for tree, weight in enumerate(weights):
            for node, split_feature, split_threshold, prediction in _parse_tree_nodes(
                node_matches
            ):
                if prediction is None:
                    feature[tree, node], threshold[tree, node] = int(
                        split_feature
                    ), float(split_threshold)
                else:
                    value[tree, node << (depth + 1 - node.bit_length())] = (
                        weight * float(prediction)
                    )
        edges = []
        last_bin = np.full(shape, N_BINS, np.uint8)
        for i in range(model.numFeatures):
            feature_edges, last_bin[feature == i] = np.unique(
                threshold[feature == i], return_inverse=True
            )
            edges.append(feature_edges)
        return cls(edges, feature, last_bin, value, depth)

    def probability(self, scaling: Scaling) -> Column:
        """Return the probability of label 1, computed from the unscaled columns. Nulls are imputed with the mean.

        Only features used in a split are read, and models scored in the same step share one transfer of each column.
        """
        used_features = np.union1d([0], self.feature[self.feature >= 0])
        bin_params = [
            (self.edges[i], scaling.means[i], scaling.scales[i]) for i in used_features
        ]
        n_leaves = 2**self.depth
        features = np.searchsorted(used_features, self.feature[:, :n_leaves])
        last_bins = self.last_bin[:, :n_leaves]
        leaf_values = self.value[:, n_leaves:]

        def score_batch(*columns: pa.Array) -> pa.Array:
            bins = np.array(
                [
                    _bin_column(column, *params)
                    for column, params in zip(columns, bin_params, strict=True)
                ],
                np.uint8,
            )
            margins = np.zeros(bins.shape[1])
            for feature, last_bin, value in zip(
                features, last_bins, leaf_values, strict=True
            ):
                margins += value.take(
                    _find_leaf_indices(bins[feature] > last_bin[:, None])
                )
            return pa.array(1 - 1 / (1 + np.exp(2 * margins)))

        return F.arrow_udf(score_batch, "double")(
            *[F.expr(f"double(`{scaling.features[i]}`)") for i in used_features]
        )


def _bin_column(
    column: pa.Array, edges: np.ndarray, mean: float | None, scale: float | None
) -> np.ndarray:
    if mean is None or not scale:
        return assign_bins(edges, np.zeros(len(column)))
    return assign_bins(edges, (column.fill_null(mean).to_numpy() - mean) / scale)


def _find_leaf_indices(goes_right: np.ndarray) -> np.ndarray:
    """Return each row's zero-based leaf index from its split decisions, resolving one level at a time, bottom-up."""
    leaves = np.arange(len(goes_right), dtype=np.uint8)[:, None]
    while len(leaves) > 1:
        left, right = leaves[::2], leaves[1::2]
        leaves = left + goes_right[len(left) : len(leaves)].view(np.uint8) * (
            right - left
        )
    return leaves[0]


def _parse_tree_nodes(
    node_matches: Iterator[re.Match], node: int = 1
) -> Iterator[tuple]:
    """Yield (node index, split feature, threshold, prediction) for each node of the next tree, in preorder."""
    split_feature, split_threshold, prediction = next(node_matches).groups()
    yield node, split_feature, split_threshold, prediction
    if prediction is None:
        yield from _parse_tree_nodes(node_matches, 2 * node)
        yield from _parse_tree_nodes(node_matches, 2 * node + 1)
