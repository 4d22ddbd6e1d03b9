"""Logistic regression for large training sets, using Newton's method.

The objective matches MLlib's ``LogisticRegression``, whose L-BFGS solver needs hundreds of full scans on highly
correlated features such as sensor readings. Here a single Spark aggregation computes the loss, gradient and Hessian
over all rows, and about ten iterations converge. As in ``boosting``, rows are staged in the shared folder if it is
mounted.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from stackwatch.operators.scaling import Scaling

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The Hessian grows quadratically with the feature count, so wider datasets fall back to MLlib.
MAX_INPUTS = 1_000

# Stop when a full step would reduce the objective by less than this fraction.
_TOLERANCE = 1e-9
_PART_VALUES = 2**17
# Maximum total size of partial aggregates to merge on the driver; above this, use treeReduce.
_MAX_MERGE_BYTES = 2**27


def minimize_log_loss(
    rows: DataFrame,
    scaling: Scaling,
    class_weights: np.ndarray,
    max_iterations: int,
    folder: str | None = None,
) -> np.ndarray:
    """Minimize the weighted log loss with L2 regularization and return the coefficients followed by the intercept.

    The penalty is half the sum of squared coefficients. ``rows`` has one double column per feature in ``scaling``,
    followed by the label. ``class_weights`` holds the weights for labels 0 and 1. The rows are written to ``folder``,
    which must be mounted on all executors, or cached if no folder is given.
    """
    standardize_kwargs = {
        "means": scaling.means,
        "scales": scaling.scales,
        "folder": folder,
    }
    parts = rows.mapInArrow(
        partial(_standardize_partition, **standardize_kwargs),
        "content binary, path string",
    ).rdd.map(tuple)
    penalty = np.r_[np.ones(len(scaling.features)), 0.0]
    use_tree_reduce = (
        parts.getNumPartitions() * 8 * len(penalty) ** 2 > _MAX_MERGE_BYTES
    )
    best_coefs = np.zeros(len(penalty))
    step = np.zeros(len(penalty))
    best_objective = np.inf
    parts.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        for _ in range(max_iterations):
            candidate = best_coefs + step
            partial_sums = parts.mapPartitions(
                partial(
                    _compute_loss_and_derivatives,
                    coefficients=candidate,
                    class_weights=class_weights,
                )
            )
            total = (
                partial_sums.treeReduce(add)
                if use_tree_reduce
                else partial_sums.reduce(add)
            )
            objective = total[-1, -1] + penalty @ candidate**2 / 2
            if objective <= best_objective:
                best_coefs, best_objective, gradient = (
                    candidate,
                    objective,
                    total[-1, :-1] + penalty * candidate,
                )
                step = -np.linalg.solve(total[:-1, :-1] + np.diag(penalty), gradient)
            else:
                step /= 2
            if -gradient @ step / 2 <= _TOLERANCE * best_objective:
                return best_coefs + step
    finally:
        parts.unpersist()
    return best_coefs


def _standardize_partition(
    batches: Iterator[pa.RecordBatch],
    means: list[float | None],
    scales: list[float | None],
    folder: str | None,
) -> Iterator[pa.RecordBatch]:
    """Serialize rows of standardized features, intercept term and label, yielding bytes or the partition's file path."""

    def standardize_batch(batch: pa.RecordBatch) -> np.ndarray:
        values = np.zeros((len(means) + 2, len(batch)))
        for i, (mean, scale) in enumerate(zip(means, scales, strict=True)):
            if mean is not None and scale:
                values[i] = (batch.column(i).fill_null(mean).to_numpy() - mean) / scale
        values[-2], values[-1] = 1, batch.column(len(means)).to_numpy()
        return values.T

    schema = pa.schema({"content": pa.binary(), "path": pa.string()})
    if not folder:
        for values in map(standardize_batch, batches):
            contents = [
                part.tobytes()
                for part in np.array_split(values, values.size // _PART_VALUES + 1)
            ]
            yield pa.record_batch([contents, [None] * len(contents)], schema)
        return
    with open(path := f"{folder}/{uuid.uuid4().hex}.inputs", "wb") as file:
        bytes_written = sum(
            file.write(standardize_batch(batch).tobytes()) for batch in batches
        )
    if bytes_written:
        yield pa.record_batch([[None], [path]], schema)


def _compute_loss_and_derivatives(
    parts: Iterable[tuple], coefficients: np.ndarray, class_weights: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield one matrix per partition: the Hessian, plus a last row holding the gradient followed by the loss."""
    width = len(coefficients) + 1
    total = np.zeros((width, width))
    for content, path in parts:
        matrix = (
            np.asarray(np.memmap(path, np.float64, "r"))
            if path
            else np.frombuffer(content)
        ).reshape(-1, width)
        for chunk in np.array_split(matrix, matrix.size // _PART_VALUES + 1):
            inputs, labels = chunk[:, :-1], chunk[:, -1]
            weights = class_weights.take(labels.astype(np.intp))
            signs = 1 - 2 * labels
            neg_margins = signs * (inputs @ coefficients)
            odds = np.exp(-np.abs(neg_margins))
            total[-1, -1] += weights @ (np.maximum(neg_margins, 0) + np.log1p(odds))
            total[-1, :-1] += (
                weights
                * signs
                * np.where(neg_margins > 0, 1, odds)
                / (1 + odds)
                @ inputs
            )
            weighted_inputs = inputs * (np.sqrt(weights * odds) / (1 + odds))[:, None]
            total[:-1, :-1] += weighted_inputs.T @ weighted_inputs
    yield total
