"""Histogram-based gradient-boosted trees for large training sets.

The trees match MLlib's ``GBTClassifier``: the same loss, gain, leaves and number of bins. MLlib keeps several objects
per row and scans every row at every level. Here each feature value takes five bits in a block of rows, and each level
is one Spark aggregation over the smaller child of each split; the sibling's histogram is derived by subtracting from
the parent's. Histograms are integer sums, so the trees do not depend on partitioning and the rows need no sorting.

Transferring bins and margins from Spark's cache to Python at each level costs more than building the histograms. When
the shared folder is a mounted filesystem, they are therefore stored there and only their paths are cached. Files are
immutable once written, so tasks are safe to retry.
"""

from __future__ import annotations

import math
import os
import pickle
import shutil
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, reduce
from operator import add, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in MLlib: bins per feature, and the sample size used to compute bin edges. The trees are trained on all rows.
N_BINS, EDGE_SAMPLE_ROWS = 32, 10_000
# The work per row doubles with each level, so deeper trees fall back to MLlib.
MAX_DEPTH = 8

# One 64-bit integer packs a block's row count (low bits) and its sum of residuals, each of which is at most 4.
_BLOCK_ROWS = 2**18 - 1
_COUNT_BITS = 18
_RESIDUAL_UNITS = 2**26
# A 16-bit *code* packs the bins of three features. From _ROWS_FOR_CODES rows up, aggregating by code is faster.
_BIN_BITS = 5
_BINS_PER_CODE = 3
_ROWS_FOR_CODES = 3_000
# Task cost is measured in bins. Computing a row's margin and node costs as much as _BINS_PER_ROW bins.
_BINS_PER_ROW = 40
_MIN_TASK_BINS = 2**25
_MAX_TASK_BINS = 2**28
# Spark reads thousands of values per batch, so cap the bytes of codes in each binary value.
_PART_BYTES = 2**14
_TREES_PER_CHECKPOINT = 25
# A Python task whose input is only a few paths stalls about 40 ms on TCP delayed ACK. This much padding avoids that.
_PADDING_BYTES = 2**17
# Maximum bytes of histograms to merge on the driver before switching to treeReduce.
_MAX_MERGE_BYTES = 2**27
# The gain that rounding error alone can produce in a node whose residuals are all equal.
_MIN_GAIN = 1e-24


class Tree(NamedTuple):
    """A decision tree stored as per-node arrays. The root is node 1, and the children of node n are 2n and 2n + 1.

    A row goes right if its bin for ``feature`` is greater than ``last_bin``. Leaves have zero ``gain``, route all rows
    left and propagate their ``value`` to the left child, so every row ends at the deepest level.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    weight: np.ndarray
    n_rows: np.ndarray


class _Block(NamedTuple):
    """A block of rows with the same label. ``codes`` has one column per row."""

    label: int
    codes: np.ndarray
    margins: np.ndarray

    @classmethod
    def of(
        cls,
        label: int,
        codes: np.ndarray | str,
        margins: np.ndarray | str,
        _padding: bytes = b"",
    ) -> _Block:
        """Build a block from a cached tuple, which holds either the arrays or their file paths."""
        if isinstance(codes, str):
            margins = np.asarray(np.memmap(margins, np.float64, "r"))
            codes = np.asarray(np.memmap(codes, np.uint16, "r")).reshape(
                -1, len(margins)
            )
        return cls(label, codes, margins)

    def amounts(self, row_indices: np.ndarray | None) -> np.ndarray:
        """Pack a count of 1 with the absolute residual (log loss gradient) for each given row, or all rows if None."""
        residuals = (
            self.margins.copy()
            if row_indices is None
            else self.margins.take(row_indices, mode="wrap")
        )
        residuals *= 4.0 * self.label - 2
        np.exp(residuals, out=residuals)
        residuals += 1
        np.divide(4 * _RESIDUAL_UNITS, residuals, out=residuals)
        # Adding 2**52 rounds a double to an integer and leaves that integer in the low bits of the mantissa.
        residuals += 2**52
        packed_stats = residuals.view(np.uint64)
        packed_stats <<= _COUNT_BITS
        packed_stats |= 1
        return packed_stats


def compute_bin_edges(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent values that split a sample into at most ``N_BINS`` bins of similar weight."""
    distinct_values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (distinct_values[:-1] + distinct_values[1:]) / 2
    if len(midpoints) < N_BINS:
        return midpoints
    cumulative_weights = np.cumsum(np.bincount(inverse_indices, weights)).tolist()
    edge_indices = []
    target = stride = cumulative_weights[-1] / N_BINS
    for i in range(len(midpoints)):
        if abs(cumulative_weights[i] - target) < abs(
            cumulative_weights[i + 1] - target
        ):
            edge_indices.append(i)
            target += stride
    return midpoints[edge_indices]


def tree_weights(n_trees: int, learning_rate: float) -> list[float]:
    """Return a weight per tree: 1 for the first, which is fitted to the labels, and the learning rate for the rest."""
    return [1.0, *[float(learning_rate)] * (n_trees - 1)]


def bin_training_sets(
    rows: DataFrame,
    edges: Sequence[Sequence[np.ndarray]],
    fill_values: Sequence[Sequence[float]],
) -> DataFrame:
    """Bin several training sets into ``negatives_<n>`` and ``positives_<n>`` columns, with many rows' codes per value.

    ``rows`` has one double column per feature, then one label column per set: 0, 1, or null for rows outside the set.
    Each set has its own ``edges`` and its own ``fill_values``, which are used to impute null features.
    """
    column_names = [
        f"{prefix}_{set_index}"
        for set_index in range(len(edges))
        for prefix in ("negatives", "positives")
    ]
    n_inputs = len(edges[0])

    def encode_set(
        features: Sequence[pa.Array], labels: pa.Array, set_index: int
    ) -> Iterator[list[bytes]]:
        codes = np.zeros((math.ceil(n_inputs / _BINS_PER_CODE), len(labels)), np.uint16)
        for i, (column, bin_edges, fill_value) in enumerate(
            zip(features, edges[set_index], fill_values[set_index], strict=True)
        ):
            bins = assign_bins(
                bin_edges, column.fill_null(fill_value).to_numpy()
            ).astype(np.uint16)
            codes[i // _BINS_PER_CODE] |= bins << _BIN_BITS * (i % _BINS_PER_CODE)
        for label in (0, 1):
            label_codes = codes.compress(
                labels.fill_null(-1).to_numpy() == label, axis=1
            )
            yield [
                chunk.tobytes()
                for chunk in np.array_split(
                    label_codes, codes.nbytes // _PART_BYTES + 1, axis=1
                )
            ]

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in (batch.columns for batch in batches):
            encoded_sets = [
                encode_set(columns[:n_inputs], labels, i)
                for i, labels in enumerate(columns[n_inputs:])
            ]
            yield pa.record_batch(
                [chunks for encoded_set in encoded_sets for chunks in encoded_set],
                column_names,
            )

    return rows.mapInArrow(
        encode_batches, ", ".join(f"{name} binary" for name in column_names)
    )


def fit_boosted_trees(
    binned_df: DataFrame,
    n_rows: int,
    n_inputs: int,
    class_weights: np.ndarray,
    step_sizes: Sequence[float],
    depth: int,
    n_cores: int,
    folder: str | None = None,
) -> list[Tree]:
    """Fit one tree per entry in ``step_sizes`` on ``n_cores`` cores, from one set's two ``bin_training_sets`` columns.

    ``class_weights`` holds the weights for labels 0 and 1. The bins and the input margins of the last two trees are
    written to ``folder``, which must be mounted on all executors. Without a folder they are cached in Spark.
    """
    margin_folders = [_create_folder(folder)] if folder else []
    initial_blocks = blocks = _build_blocks(
        binned_df, n_rows, n_inputs, n_cores, folder, *margin_folders
    )
    persisted_rdds, trees = [], []
    try:
        for iteration, step_size in enumerate(step_sizes):
            # Blocks are already bytes. A serialized storage level would decompress them again at every tree level.
            persisted_rdds.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            if not iteration or not folder and iteration % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            tree = _grow(blocks, n_inputs, class_weights, depth)
            if not iteration:
                # The first tree is fitted to labels of -1 and 1, which are half the residuals at a margin of 0.
                tree = tree._replace(value=tree.value / 2, gain=tree.gain / 4)
            trees.append(tree)
            update_kwargs = {
                "splits": (tree.feature, tree.last_bin, depth),
                "values": step_size * tree.value,
            }
            if len(persisted_rdds) > (2 if folder else 1):
                persisted_rdds.pop(-2).unpersist()
            if folder:
                if iteration:
                    shutil.rmtree(margin_folders.pop(0), ignore_errors=True)
                margin_folders.append(_create_folder(folder))
                blocks = initial_blocks.mapPartitions(
                    _make_task_function(
                        _update_margin_files,
                        folders=tuple(margin_folders),
                        **update_kwargs,
                    )
                )
            else:
                blocks = blocks.map(
                    _make_task_function(_update_margins, **update_kwargs)
                )
    finally:
        for rdd in persisted_rdds:
            rdd.unpersist()
    return trees


def _create_folder(parent: str) -> str:
    os.mkdir(path := f"{parent}/{uuid.uuid4().hex}")
    return path


def _make_task_function(function: Callable, **kwargs: object) -> Callable:
    """Bind ``kwargs`` to a task function. It is pickled only once, as that takes as long as a small tree level."""
    pickled_function = _pickle_function(function)
    return lambda blocks: pickle.loads(pickled_function)(blocks, **kwargs)


@cache
def _pickle_function(function: Callable) -> bytes:
    return cloudpickle.dumps(function)


def _build_blocks(
    binned_df: DataFrame,
    n_rows: int,
    n_inputs: int,
    n_cores: int,
    folder: str | None,
    margin_folder: str | None = None,
) -> RDD:
    """Group the binned rows into blocks with zero margins, partitioned evenly across the cores."""
    total_cost = n_rows * (n_inputs + _BINS_PER_ROW)
    n_tasks = min(
        math.ceil(total_cost / _MIN_TASK_BINS),
        math.ceil(total_cost / _MAX_TASK_BINS / n_cores) * n_cores,
    )
    n_codes = math.ceil(n_inputs / _BINS_PER_CODE)

    def create_block(label: int, codes: np.ndarray) -> tuple:
        codes, margins, block_id = (
            np.ascontiguousarray(codes),
            np.zeros(codes.shape[1]),
            uuid.uuid4().hex,
        )
        if not folder:
            return label, codes, margins
        codes.tofile(codes_file := f"{folder}/{block_id}.bins")
        margins.tofile(margins_file := f"{margin_folder}/{block_id}.margins")
        return label, codes_file, margins_file

    def merge_chunks(chunks: Iterable[Row]) -> Iterator[tuple]:
        buffers, row_counts = [[], []], [0, 0]
        for chunk in chunks:
            for label, buffer in enumerate(buffers):
                buffer.append(
                    np.frombuffer(chunk[label], np.uint16).reshape(n_codes, -1)
                )
                row_counts[label] += buffer[-1].shape[1]
                while row_counts[label] >= _BLOCK_ROWS:
                    block_codes, remainder = np.hsplit(np.hstack(buffer), [_BLOCK_ROWS])
                    buffer[:], row_counts[label] = [remainder.copy()], remainder.shape[
                        1
                    ]
                    yield create_block(label, block_codes)
        for label, buffer in enumerate(buffers):
            if any(codes.size for codes in buffer):
                yield create_block(label, np.hstack(buffer))

    return binned_df.repartition(n_tasks).rdd.mapPartitions(merge_chunks)


def assign_bins(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the edges below each value (all edges for NaN). With few edges, a linear scan beats binary search."""
    return len(edges) - (values <= edges[:, None]).view(np.uint8).sum(
        axis=0, dtype=np.uint8
    )


def _assign_nodes(
    codes: np.ndarray, feature: np.ndarray, last_bin: np.ndarray, level: int
) -> np.ndarray:
    """Return the node that each row reaches at ``level``."""
    feature = feature.tolist()
    last_bin = last_bin.tolist()
    nodes = np.ones(codes.shape[1], np.min_scalar_type(len(feature)))
    bins, in_node, above_threshold = np.empty(len(nodes), np.uint16), *np.empty(
        (2, len(nodes)), bool
    )
    for first_node in (2**ancestor_level for ancestor_level in range(level)):
        goes_right = np.zeros(len(nodes), bool)
        for node in range(first_node, 2 * first_node):
            if last_bin[node] < N_BINS:
                code_index = feature[node] // _BINS_PER_CODE
                shift = _BIN_BITS * (feature[node] % _BINS_PER_CODE)
                np.bitwise_and(codes[code_index], N_BINS - 1 << shift, out=bins)
                np.greater(bins, last_bin[node] << shift, out=above_threshold)
                above_threshold &= np.equal(nodes, node, out=in_node)
                goes_right |= above_threshold
        nodes += nodes
        nodes += goes_right.view(np.uint8)
    return nodes


def _group_rows_by_node(nodes: np.ndarray, counted: np.ndarray) -> list[np.ndarray]:
    """Return the row indices for each node in ``counted``. One search plus a sort is faster than a search per node."""
    row_indices = np.flatnonzero(
        reduce(or_, (nodes == node for node in counted.tolist()))
    )
    if len(counted) == 1:
        return [row_indices]
    order = np.argsort(row_nodes := nodes.take(row_indices), kind="stable")
    row_indices, row_nodes, target_nodes = (
        row_indices.take(order),
        row_nodes.take(order),
        counted.astype(nodes.dtype),
    )
    return [
        row_indices[start:end]
        for start, end in zip(
            row_nodes.searchsorted(target_nodes),
            row_nodes.searchsorted(target_nodes, "right"),
        )
    ]


def _update_margins(fields: tuple, splits: tuple, values: np.ndarray) -> tuple:
    """Add a tree's predictions to a block's margins. Blocks are cached as plain tuples to avoid pickling this module."""
    block = _Block.of(*fields)
    margins = values.take(_assign_nodes(block.codes, *splits), mode="wrap")
    margins += block.margins
    return *fields[:2], margins


def _update_margin_files(
    blocks: Iterable[tuple], folders: tuple, splits: tuple, values: np.ndarray
) -> Iterator[tuple]:
    """Apply ``_update_margins`` to the margin files in one folder and write the results atomically to the next."""
    for block_index, (label, codes, initial_path) in enumerate(blocks):
        input_path, output_path = (
            f"{folder}/{os.path.basename(initial_path)}" for folder in folders
        )
        _update_margins((label, codes, input_path), splits, values)[-1].tofile(
            temp_path := f"{output_path}.{uuid.uuid4().hex}"
        )
        os.replace(temp_path, output_path)
        yield label, codes, output_path, bytes(0 if block_index else _PADDING_BYTES)


def _compute_histograms(
    blocks: Iterable[tuple], splits: tuple, counted: np.ndarray, n_inputs: int
) -> Iterator[np.ndarray]:
    """Yield row counts and residual sums for the ``counted`` nodes, indexed by node, statistic, label, feature and bin."""
    histograms = np.zeros((len(counted), 2, 2, n_inputs, N_BINS), np.uint64)
    for block in (_Block.of(*fields) for fields in blocks):
        rows_by_node = dict(
            enumerate(_group_rows_by_node(_assign_nodes(block.codes, *splits), counted))
        )
        small_groups = {
            i: indices
            for i, indices in rows_by_node.items()
            if 0 < len(indices) < _ROWS_FOR_CODES
        }
        block_histograms = {
            i: _histogram_by_code(block, indices)
            for i, indices in rows_by_node.items()
            if len(indices) >= _ROWS_FOR_CODES
        }
        if small_groups:
            block_histograms |= zip(
                small_groups,
                _histogram_by_bin(block, list(small_groups.values())),
                strict=True,
            )
        for i, packed in block_histograms.items():
            histograms[i, 0, block.label] += packed[:n_inputs] & 2**_COUNT_BITS - 1
            histograms[i, 1, block.label] += packed[:n_inputs] >> _COUNT_BITS
    yield histograms


def _histogram_by_code(block: _Block, row_indices: np.ndarray) -> np.ndarray:
    """Sum a large group's packed stats by feature and bin, by marginalizing one joint three-feature histogram per code."""
    is_full_block = len(row_indices) == len(block.margins)
    packed_stats = block.amounts(None if is_full_block else row_indices)
    joint_3d = np.empty((N_BINS, N_BINS**2), np.uint64)
    histograms = np.empty((len(block.codes), _BINS_PER_CODE, N_BINS), np.uint64)
    cell_indices = np.empty(len(row_indices), np.intp)
    for code_histograms, code_values in zip(histograms, block.codes, strict=True):
        joint_3d.fill(0)
        cell_indices[:] = (
            code_values if is_full_block else code_values.take(row_indices, mode="wrap")
        )
        np.add.at(joint_3d.ravel(), cell_indices, packed_stats)
        joint_2d = joint_3d.sum(axis=0).reshape(N_BINS, N_BINS)
        code_histograms[:] = (
            joint_2d.sum(axis=0),
            joint_2d.sum(axis=1),
            joint_3d.sum(axis=1),
        )
    return histograms.reshape(-1, N_BINS)


def _histogram_by_bin(block: _Block, groups: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the packed stats of small groups of rows by group, feature and bin."""
    codes = block.codes
    row_indices = np.concatenate(groups)
    group_offsets = np.repeat(
        N_BINS * np.arange(len(groups), dtype=np.uint16), [*map(len, groups)]
    )
    packed_stats = block.amounts(row_indices)
    histograms = np.zeros((len(codes), _BINS_PER_CODE, len(groups) * N_BINS), np.uint64)
    for code_histograms, code_values in zip(
        histograms, codes.take(row_indices, axis=1, mode="wrap"), strict=True
    ):
        for slot, feature_histogram in enumerate(code_histograms):
            np.add.at(
                feature_histogram,
                (group_offsets | code_values >> _BIN_BITS * slot & N_BINS - 1).astype(
                    np.intp
                ),
                packed_stats,
            )
    return histograms.reshape(-1, len(groups), N_BINS).swapaxes(0, 1)


def _grow(blocks: RDD, n_inputs: int, class_weights: np.ndarray, depth: int) -> Tree:
    size = 2 ** (depth + 1)
    n_tasks = blocks.getNumPartitions()
    tree = Tree(
        np.zeros(size, int),
        np.full(size, N_BINS, np.uint8),
        *np.zeros((3, size)),
        np.zeros(size, int),
    )
    target_nodes, parent_histograms = [1], {}
    for level in range(max(depth, 1)):
        splits = tree.feature, tree.last_bin, level
        partials_rdd = blocks.mapPartitions(
            _make_task_function(
                _compute_histograms,
                splits=splits,
                counted=np.array(target_nodes),
                n_inputs=n_inputs,
            )
        )
        use_tree_reduce = (
            n_tasks * len(target_nodes) * n_inputs * N_BINS * 32 > _MAX_MERGE_BYTES
        )
        histograms = dict(
            zip(
                target_nodes,
                (
                    partials_rdd.treeReduce(add)
                    if use_tree_reduce
                    else partials_rdd.reduce(add)
                ),
                strict=True,
            )
        )
        histograms |= {
            node ^ 1: parent_histograms[node // 2] - hist
            for node, hist in histograms.items()
            if node > 1
        }
        if not level:
            _set_node_stats(tree, 1, histograms[1][:, :, 0].sum(axis=-1), class_weights)
        parent_histograms = {
            node: hist
            for node, hist in histograms.items()
            if depth and _split_node(tree, node, hist, class_weights)
        }
        target_nodes = [
            min(2 * node, 2 * node + 1, key=tree.n_rows.__getitem__)
            for node in parent_histograms
        ]
        if not target_nodes:
            break
    for node in range(1, size // 2):
        if not tree.gain[node]:
            tree.value[2 * node] = tree.value[node]
    return tree


def _weight_and_mean(
    stats: np.ndarray, class_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    (counts, residuals), (negative_weight, positive_weight) = stats, class_weights
    weight = negative_weight * counts[0] + positive_weight * counts[1]
    residual_sum = (
        positive_weight * residuals[1] - negative_weight * residuals[0]
    ) / _RESIDUAL_UNITS
    return weight, residual_sum / np.where(weight > 0, weight, 1)


def _set_node_stats(
    tree: Tree, node: int, stats: np.ndarray, class_weights: np.ndarray
) -> None:
    tree.weight[node], tree.value[node] = _weight_and_mean(stats, class_weights)
    tree.n_rows[node] = stats[0].sum()


def _split_node(
    tree: Tree, node: int, histogram: np.ndarray, class_weights: np.ndarray
) -> bool:
    """Apply the split that most reduces residual variance, or return False if none does. Ties go to the first feature."""
    left = histogram.cumsum(axis=-1)
    right = left[..., -1:] - left
    (left_weight, left_mean), (right_weight, right_mean) = (
        _weight_and_mean(stats, class_weights) for stats in (left, right)
    )
    gains = (
        left_weight * right_weight * ((left_mean - right_mean) / tree.weight[node]) ** 2
    )
    feature, last_bin = best_split = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best_split] <= _MIN_GAIN:
        return False
    tree.feature[node], tree.last_bin[node], tree.gain[node] = (
        feature,
        last_bin,
        gains[best_split],
    )
    for child, child_stats in enumerate((left, right), start=2 * node):
        _set_node_stats(
            tree, child, child_stats[:, :, feature, last_bin], class_weights
        )
    return True
