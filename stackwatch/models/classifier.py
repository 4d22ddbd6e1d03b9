"""Binary classifier for failure within a prediction horizon, bundled with the preprocessing needed for inference."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial, reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwatch.concurrency import in_parallel
from stackwatch.functions.labels import DEFAULT_HORIZON_SECONDS, fails_within
from stackwatch.functions.randomness import DEFAULT_SEED, row_seed
from stackwatch.models.boosting import (
    EDGE_SAMPLE_ROWS,
    MAX_DEPTH,
    compute_bin_edges,
    bin_training_sets,
    fit_boosted_trees,
    tree_weights,
)
from stackwatch.models.newton import MAX_INPUTS, minimize_log_loss
from stackwatch.models.tree_files import as_mllib_linear_model, as_mllib_model
from stackwatch.models.tree_scores import TreeArrays
from stackwatch.operators.metrics import with_outcomes
from stackwatch.operators.relational import require_columns, row_key
from stackwatch.operators.scaling import MAX_SUBSETS, Scaling
from stackwatch.sources.files import Location
from stackwatch.sources.scratch import (
    checkpoint_root,
    materialize,
    releasing_scratch,
    scratch_folder,
)
from stackwatch.sources.tables import create_small_dataframe
from stackwatch.sources.versions import VersionedFolder

BOOSTED_TREES = "boosted_trees"
LOGISTIC_REGRESSION = "logistic_regression"
_MODEL_CLASSES = {
    BOOSTED_TREES: GBTClassificationModel,
    LOGISTIC_REGRESSION: LogisticRegressionModel,
}

_COLUMN_PARAMS = {
    "featuresCol": "_inputs",
    "labelCol": "_label",
    "weightCol": "_weight",
}

SMALL_SET_SETTING = "spark.stackwatch.training.smallSetRows"

# Up to this many rows, training time is dominated by job startup, which is faster without Python workers.
_DEFAULT_SMALL_SET_ROWS = 100_000
# Merging one task's histograms costs about as much as adding this many rows to them.
_ROWS_PER_MERGE = 2_500
_MAX_VALUES_PER_TASK = 16_000_000


def _is_large(spark: SparkSession, n_rows: int) -> bool:
    return n_rows > int(spark.conf.get(SMALL_SET_SETTING, str(_DEFAULT_SMALL_SET_ROWS)))


def _num_training_tasks(n_rows: int, n_features: int) -> int:
    """Return a task count that balances histogram build and merge costs, increased if needed to fit in memory."""
    return max(
        math.isqrt(n_rows // _ROWS_PER_MERGE),
        math.ceil(n_rows * n_features / _MAX_VALUES_PER_TASK),
        1,
    )


@dataclass(frozen=True)
class ModelSpec:
    """Model type and hyperparameters. ``balanced`` gives both classes the same total weight."""

    model_type: str = BOOSTED_TREES
    horizon: int = DEFAULT_HORIZON_SECONDS
    balanced: bool = True
    trees: int = 100
    depth: int = 6
    rate: float = 0.1
    max_iterations: int = 1000
    seed: int = DEFAULT_SEED

    def __post_init__(self):
        if self.model_type not in _MODEL_CLASSES:
            raise ValueError(
                f"unknown model type {self.model_type!r}; use one of {', '.join(_MODEL_CLASSES)}"
            )

    @property
    def is_binnable(self) -> bool:
        """Whether large datasets are trained with the histogram-based ``boosting`` module."""
        return self.model_type == BOOSTED_TREES and self.depth <= MAX_DEPTH

    def class_weights(self, positives: int, negatives: int) -> tuple[float, float]:
        """Return the weights of the positive and negative classes, in that order."""
        if not self.balanced:
            return 1.0, 1.0
        if self.model_type == BOOSTED_TREES:
            return negatives / positives, 1.0
        n_rows = positives + negatives
        return n_rows / (2 * positives), n_rows / (2 * negatives)

    def estimator(self, n_rows: int) -> Estimator:
        if self.model_type == BOOSTED_TREES:
            tree_params = {
                "maxIter": self.trees,
                "maxDepth": self.depth,
                "stepSize": self.rate,
            }
            estimator = GBTClassifier(
                **tree_params, seed=self.seed, checkpointInterval=5, **_COLUMN_PARAMS
            )
        else:
            # MLlib averages the loss over rows, so 1/n gives an L2 penalty of half the sum of squared coefficients.
            reg_params = {"regParam": 1 / n_rows, "standardization": False}
            estimator = LogisticRegression(
                **reg_params, maxIter=self.max_iterations, **_COLUMN_PARAMS
            )
        return (
            estimator.setProbabilityCol("_probability")
            .setRawPredictionCol("")
            .setPredictionCol("")
        )


@dataclass(frozen=True)
class FailureModel:
    """A fitted classifier with its hyperparameters, feature names and feature scaling."""

    spec: ModelSpec
    scaling: Scaling
    classifier: GBTClassificationModel | LogisticRegressionModel

    def __post_init__(self):
        if not isinstance(self.classifier, _MODEL_CLASSES[self.spec.model_type]):
            raise ValueError(
                f"the classifier is not a trained {self.spec.model_type} model"
            )

    @classmethod
    def fit(
        cls, rows: DataFrame, features: Sequence[str], spec: ModelSpec = ModelSpec()
    ) -> FailureModel:
        """Fit the scaling, class weights and classifier using only ``rows``."""
        return TrainingSet.of(rows, features, spec.horizon).fit(spec)

    @classmethod
    def fit_each(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        specs: Sequence[ModelSpec],
        subsets: Sequence[Column],
    ) -> list[FailureModel]:
        """Fit one model per spec on the rows matching the corresponding filter in ``subsets``.

        Scanning a wide table costs more than training trees on it, so large subsets are scaled and binned together.
        """
        if len(specs) > MAX_SUBSETS:
            chunks = slice(MAX_SUBSETS), slice(MAX_SUBSETS, None)
            return [
                model
                for chunk in chunks
                for model in cls.fit_each(rows, features, specs[chunk], subsets[chunk])
            ]
        require_columns(rows, [*features, "time_to_failure"])
        spark = rows.sparkSession
        pairs = list(zip(specs, subsets, strict=True))
        labels = [
            F.when(subset, fails_within(spec.horizon).cast("int"))
            for spec, subset in pairs
        ]
        class_counts = rows.agg(
            *[
                F.array(F.count_if(label == 1), F.count_if(label == 0))
                for label in labels
            ]
        ).collect()[0]
        if not all(
            spec.is_binnable and all(counts) and _is_large(spark, sum(counts))
            for spec, counts in zip(specs, class_counts)
        ):
            return in_parallel(
                spark,
                [
                    partial(cls.fit, rows.filter(subset), features, spec)
                    for spec, subset in pairs
                ],
            )
        scalings = Scaling.fit_each(rows, features, subsets)
        fits = [
            _BinnedFitSpec(*args, *counts)
            for *args, counts in zip(specs, scalings, labels, class_counts, strict=True)
        ]
        return _fit_boosted_models(rows, fits)

    @property
    def features(self) -> list[str]:
        return self.scaling.features

    @property
    def horizon(self) -> int:
        return self.spec.horizon

    @property
    def model_type(self) -> str:
        return self.spec.model_type

    @cached_property
    def _trees(self) -> TreeArrays | None:
        return (
            TreeArrays.of(self.classifier) if self.model_type == BOOSTED_TREES else None
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the failure probability ``pred_proba`` to a batch or streaming DataFrame. Null features are imputed."""
        require_columns(rows, self.features)
        if self._trees:
            return rows.withColumn("pred_proba", self._trees.probability(self.scaling))
        scored = self.classifier.transform(
            rows.withColumn("_inputs", array_to_vector(self.scaling.filled_array()))
        )
        failure_probability = vector_to_array(F.col("_probability"))[1]
        return scored.withColumn("pred_proba", failure_probability).drop(
            "_inputs", "_probability"
        )

    def outcomes(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Score labelled rows and return ``columns`` plus ``positive``, ``alarm`` and ``pred_proba`` for evaluation."""
        return with_outcomes(self.score(rows), self.spec.horizon).select(
            *columns, "positive", "alarm", "pred_proba"
        )

    def ranked_features(self) -> list[tuple[str, float]]:
        """Return (feature, importance) pairs sorted by descending share of total gain, with ties broken by name."""
        if self.spec.model_type != BOOSTED_TREES:
            raise ValueError("only boosted trees have feature importances")
        importances = zip(
            self.features,
            self.classifier.featureImportances.toArray().tolist(),
            strict=True,
        )
        return sorted(importances, key=lambda pair: (-pair[1], pair[0]))

    def importances(self, spark: SparkSession, top: int | None = None) -> DataFrame:
        rows = [
            {"feature_rank": rank, "feature": name, "importance": importance}
            for rank, (name, importance) in enumerate(
                self.ranked_features()[:top], start=1
            )
        ]
        return create_small_dataframe(
            spark, rows, "feature_rank int, feature string, importance double"
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model bundle, replacing any previous version only after the write completes."""
        metadata = {"spec": asdict(self.spec), "scaling": asdict(self.scaling)}
        writer = self.classifier.write().session(spark)
        VersionedFolder(spark, folder).replace(
            metadata, lambda path: writer.save(f"{path}/classifier")
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        return bool(VersionedFolder(spark, folder).current())

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FailureModel:
        model_folder = VersionedFolder(spark, folder)
        version = model_folder.require("trained model")[-1]
        metadata = model_folder.description(version)
        spec = ModelSpec(**metadata["spec"])
        classifier = (
            _MODEL_CLASSES[spec.model_type]
            .read()
            .session(spark)
            .load(f"{version.path}/classifier")
        )
        return cls(spec, Scaling(**metadata["scaling"]), classifier)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled, standardized feature vectors, reusable across fits. Large datasets also keep the ``unscaled`` rows."""

    examples: DataFrame
    scaling: Scaling
    horizon: int
    positives: int
    negatives: int
    unscaled: DataFrame | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        horizon: int = DEFAULT_HORIZON_SECONDS,
    ) -> TrainingSet:
        """Label the rows and fit their scaling. The input is scanned several times, so materialize it if expensive.

        Small datasets are repartitioned deterministically and checkpointed. Large ones are read in place, since a
        sorted copy would take several times their size on disk; the least significant digits of their scaling
        statistics can therefore depend on the storage layout.
        """
        require_columns(rows, [*features, "time_to_failure"])
        keys = row_key(rows)
        is_positive = fails_within(horizon)
        positives, negatives = rows.agg(
            F.count_if(is_positive), F.count_if(~is_positive)
        ).collect()[0]
        if not (positives and negatives):
            raise ValueError(
                f"cannot train on one class: {positives} positive and {negatives} negative rows"
            )
        checkpoint_root(rows.sparkSession)
        labelled = rows.select(
            *dict.fromkeys([*keys, *features]),
            is_positive.cast("double").alias("_label"),
        )
        n_rows = positives + negatives
        is_large = _is_large(rows.sparkSession, n_rows)
        if not is_large:
            labelled = _repartition_deterministically(labelled, n_rows, len(features))
        scaling = Scaling.fit(labelled, features)
        return cls(
            _assemble_vectors(labelled, scaling),
            scaling,
            horizon,
            positives,
            negatives,
            labelled if is_large else None,
        )

    def laid_out_examples(self) -> DataFrame:
        """Return ``examples`` with deterministic partitioning and row order, for classifiers sensitive to them."""
        if self.unscaled is None:
            return self.examples
        return _assemble_vectors(
            _repartition_deterministically(
                self.unscaled, self.n_rows, len(self.scaling.features)
            ),
            self.scaling,
        )

    @property
    def n_rows(self) -> int:
        return self.positives + self.negatives

    def restricted_to(self, features: Sequence[str]) -> TrainingSet:
        """Select ``features`` in the given order, without rescaling, shuffling or checkpointing again."""
        indices = [self.scaling.features.index(name) for name in features]
        sliced = VectorSlicer(
            inputCol="_inputs", outputCol="_kept", indices=indices
        ).transform(self.examples)
        scaling = Scaling(
            **{
                name: [values[i] for i in indices]
                for name, values in asdict(self.scaling).items()
            }
        )
        return replace(
            self,
            examples=sliced.select(F.col("_kept").alias("_inputs"), "_label"),
            scaling=scaling,
        )

    def fit(self, spec: ModelSpec) -> FailureModel:
        if spec.horizon != self.horizon:
            raise ValueError(
                f"the rows are labelled for {self.horizon} seconds, not for {spec.horizon}"
            )
        if spec.is_binnable and self.unscaled is not None:
            fit = _BinnedFitSpec(
                spec,
                self.scaling,
                F.col("_label").cast("int"),
                self.positives,
                self.negatives,
            )
            return _fit_boosted_models(self.unscaled, [fit])[0]
        positive_weight, negative_weight = spec.class_weights(
            self.positives, self.negatives
        )
        within_feature_limit = len(self.scaling.features) <= MAX_INPUTS
        if (
            spec.model_type == LOGISTIC_REGRESSION
            and self.unscaled is not None
            and within_feature_limit
        ):
            return self._fit_by_newton(
                spec, np.array([negative_weight, positive_weight])
            )
        weight = F.when(F.col("_label") == 1, positive_weight).otherwise(
            negative_weight
        )
        examples = (
            self.laid_out_examples()
            if spec.model_type == BOOSTED_TREES
            else self.examples
        )
        classifier = spec.estimator(self.n_rows).fit(
            examples.withColumn("_weight", weight)
        )
        return FailureModel(spec, self.scaling, classifier)

    def _fit_by_newton(
        self, spec: ModelSpec, class_weights: np.ndarray
    ) -> FailureModel:
        _require_finite(self.scaling)
        spark = self.unscaled.sparkSession
        estimator = spec.estimator(self.n_rows)
        rows = self.unscaled.selectExpr(
            *_cast_to_doubles(self.scaling.features), "_label"
        )
        with releasing_scratch():
            folder = Location(spark, scratch_folder(spark)).mounted_path()
            *coefficients, intercept = minimize_log_loss(
                rows, self.scaling, class_weights, estimator.getMaxIter(), folder
            )
        return FailureModel(
            spec,
            self.scaling,
            as_mllib_linear_model(spark, estimator, coefficients, intercept),
        )


class _BinnedFitSpec(NamedTuple):
    """Configuration for training boosted trees on the rows where ``label`` is not null."""

    spec: ModelSpec
    scaling: Scaling
    label: Column
    positives: int
    negatives: int

    @property
    def n_rows(self) -> int:
        return self.positives + self.negatives

    @property
    def class_weights(self) -> np.ndarray:
        return np.array(self.spec.class_weights(self.positives, self.negatives)[::-1])

    @property
    def means(self) -> list[float]:
        return [mean or 0.0 for mean in self.scaling.means]

    def sampled_label(self, keys: Sequence[str]) -> Column:
        """Return the label for rows sampled by key to compute bin edges, and null for all other rows."""
        return F.when(
            F.pmod(row_seed(self.spec.seed, keys), F.lit(self.n_rows))
            < EDGE_SAMPLE_ROWS,
            self.label,
        )

    def edges(
        self, sample: Sequence[pa.ChunkedArray], labels: pa.ChunkedArray
    ) -> list[np.ndarray]:
        labels = labels.fill_null(-1).to_numpy()
        order = np.argsort(labels)[np.count_nonzero(labels < 0) :]
        weights = self.class_weights[labels[order]]
        columns_with_means = zip(sample, self.means, strict=True)
        return [
            compute_bin_edges(values.fill_null(mean).to_numpy()[order], weights)
            for values, mean in columns_with_means
        ]

    def grow(
        self, binned_df: DataFrame, edges: Sequence[np.ndarray], cores: int
    ) -> FailureModel:
        spark = binned_df.sparkSession
        estimator = self.spec.estimator(self.n_rows)
        step_sizes = tree_weights(estimator.getMaxIter(), estimator.getStepSize())
        depth = estimator.getMaxDepth()
        with releasing_scratch():
            folder = Location(spark, scratch_folder(spark)).mounted_path()
            trees = fit_boosted_trees(
                binned_df,
                self.n_rows,
                len(edges),
                self.class_weights,
                step_sizes,
                depth,
                cores,
                folder,
            )
        scales = [scale or 1.0 for scale in self.scaling.scales]
        scaled_edges = [
            (raw - mean) / scale
            for raw, mean, scale in zip(edges, self.means, scales, strict=True)
        ]
        return FailureModel(
            self.spec,
            self.scaling,
            as_mllib_model(spark, estimator, trees, step_sizes, scaled_edges),
        )


@releasing_scratch()
def _fit_boosted_models(
    rows: DataFrame, fits: Sequence[_BinnedFitSpec]
) -> list[FailureModel]:
    """Bin all rows of each fit and train boosted trees on them. The fits share their features and two input scans."""
    spark = rows.sparkSession
    features = fits[0].scaling.features
    for fit in fits:
        _require_finite(fit.scaling)

    def select_labelled_rows(labels: Sequence[Column]) -> DataFrame:
        label_columns = {f"_label_{i}": label for i, label in enumerate(labels)}
        labelled = rows.filter(
            reduce(or_, [label.isNotNull() for label in labels])
        ).withColumns(label_columns)
        return labelled.selectExpr(*_cast_to_doubles(features), *label_columns)

    sample = (
        select_labelled_rows([fit.sampled_label(row_key(rows)) for fit in fits])
        .toArrow()
        .columns
    )
    edges = [
        fit.edges(sample[: len(features)], labels)
        for fit, labels in zip(fits, sample[len(features) :])
    ]
    del sample
    binned_df = bin_training_sets(
        select_labelled_rows([fit.label for fit in fits]),
        edges,
        [fit.means for fit in fits],
    )
    if len(fits) > 1:
        binned_df = materialize(binned_df)
    cores = math.ceil(spark.sparkContext.defaultParallelism / len(fits))
    fit_dfs = [
        binned_df.select(f"negatives_{i}", f"positives_{i}") for i in range(len(fits))
    ]
    return in_parallel(
        spark,
        [
            partial(fit.grow, *args, cores)
            for fit, *args in zip(fits, fit_dfs, edges, strict=True)
        ],
    )


def _require_finite(scaling: Scaling) -> None:
    if non_finite := [
        name
        for name, mean in zip(scaling.features, scaling.means)
        if not math.isfinite(mean or 0.0)
    ]:
        raise ValueError(
            f"cannot train on values that are NaN or infinite: {', '.join(non_finite)}"
        )


def _cast_to_doubles(features: Sequence[str]) -> list[str]:
    return [f"double(`{name}`) AS `{name}`" for name in features]


def _repartition_deterministically(
    rows: DataFrame, n_rows: int, n_features: int
) -> DataFrame:
    """Repartition and sort by row key, then checkpoint. The partition count depends only on the dataset size.

    MLlib's trees sample their candidate splits per partition, so this makes the model independent of cluster
    size and storage layout.
    """
    keys = row_key(rows)
    return (
        rows.repartition(_num_training_tasks(n_rows, n_features), *keys)
        .sortWithinPartitions(*keys)
        .checkpoint()
    )


def _assemble_vectors(labelled: DataFrame, scaling: Scaling) -> DataFrame:
    return labelled.select(
        array_to_vector(scaling.filled_array()).alias("_inputs"), "_label"
    )
