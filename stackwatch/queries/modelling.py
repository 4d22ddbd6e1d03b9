"""Queries that train and evaluate failure prediction models."""

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from stackwatch.concurrency import in_parallel
from stackwatch.functions.labels import failure_label, raises_alarm
from stackwatch.models import evaluation, experiments, stress
from stackwatch.models.classifier import (
    BOOSTED_TREES,
    LOGISTIC_REGRESSION,
    FailureModel,
    ModelSpec,
    TrainingSet,
)
from stackwatch.models.evaluation import SplitDataset
from stackwatch.models.portable import PortableModel
from stackwatch.operators.features import engineer_features
from stackwatch.plans import datasets, study, training, validation
from stackwatch.schemas import MEASUREMENTS
from stackwatch.sources.scratch import materialize, scratch_folder
from stackwatch.sources.store import read_saved
from stackwatch.sources.tables import read_table, table_path, table_paths
from stackwatch.streaming.risk import FailureRisk
from stackwatch.streaming.safety import ModelWarnings


def train_and_evaluate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train linear and boosted models on the run-to-failure dataset and return test metrics and cross-validated F1."""
    return training.train_and_evaluate(
        spark, table_path(data_dir, "failure_runs"), scratch_folder(spark)
    )


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and return its coefficients."""
    return evaluation.logistic_coefficients(_load_failure_dataset(spark, data_dir))


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the F1 of the linear and boosted models on three expanding-window folds."""
    return evaluation.cross_validate(_load_failure_dataset(spark, data_dir))


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every row of the run-to-failure dataset with a saved and reloaded boosted model."""
    dataset = _load_failure_dataset(spark, data_dir)
    folder = scratch_folder(spark)
    dataset.fit().save(spark, folder)
    return _select_predictions(FailureModel.load(spark, folder).score(dataset.rows))


def train_supplied_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the run-to-failure dataset with a random forest and its scaler, loaded as a plain MLlib pipeline."""
    folder = scratch_folder(spark)
    split_path = scratch_folder(spark)
    forest = RandomForestClassifier(numTrees=100, maxDepth=6, seed=42)
    training.train_supplied_classifier(
        spark, table_path(data_dir, "failure_runs"), forest, folder, split=split_path
    )
    scored_df = PipelineModel.load(f"{folder}/pipeline").transform(
        read_saved(spark, split_path)
    )
    return _select_predictions(
        scored_df.withColumn("pred_proba", vector_to_array(scored_df["probability"])[1])
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a custom random forest should replace the linear model, with failures newly caught or missed."""
    dataset = _load_failure_dataset(spark, data_dir)
    folder = scratch_folder(spark)
    train_set = TrainingSet.of(dataset.train, dataset.features)
    forest = RandomForestClassifier(maxDepth=6, seed=42)
    fit_tasks = [
        partial(train_set.fit, ModelSpec(LOGISTIC_REGRESSION)),
        partial(PortableModel.fit, train_set, forest),
    ]
    for name, model in zip(
        ("linear", "forest"), in_parallel(spark, fit_tasks), strict=True
    ):
        model.save(spark, f"{folder}/{name}")
    model_paths = f"linear={folder}/linear,forest={folder}/forest"
    return validation.compare_saved_models(
        spark, table_path(data_dir, "failure_runs"), model_paths, folder
    )


def stream_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the state stream with a saved boosted model and return its lead time before each trip."""
    folder = scratch_folder(spark)
    _load_failure_dataset(spark, data_dir).fit().save(spark, f"{folder}/model")
    view = ModelWarnings(spark, folder, model=f"{folder}/model")
    return view.run(table_path(data_dir, "stack_states"), f"{folder}/checkpoint")


def stream_live_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the message stream with a saved boosted model and return the failure probability per unit and timestamp."""
    folder = scratch_folder(spark)
    _load_failure_dataset(spark, data_dir).fit().save(spark, f"{folder}/model")
    view = FailureRisk(
        spark, folder, table_path(data_dir, "plant_units"), f"{folder}/model"
    )
    return view.run(table_path(data_dir, "broker_messages"), f"{folder}/checkpoint")


def model_versus_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the boosted model with the baseline detectors on the same held-out rows."""
    dataset = _load_failure_dataset(spark, data_dir)
    return evaluation.model_versus_rules(dataset, dataset.fit())


def noise_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the boosted model's F1 degrades as sensor noise increases."""
    dataset = _load_failure_dataset(spark, data_dir)
    return stress.noise_robustness(dataset.rows, dataset.fit())


def missing_data_robustness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the boosted model's F1 degrades as the rate of missing values increases."""
    dataset = _load_failure_dataset(spark, data_dir)
    return stress.missing_data_robustness(dataset.rows, dataset.fit())


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare F1 with all measurements, without the five most important, and with only the ten most important."""
    dataset = _load_failure_dataset(spark, data_dir)
    return stress.feature_ablation(dataset, dataset.fit())


def unseen_fault_generalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate failure prediction on fault types that were held out of training."""
    runs = materialize(read_table(spark, data_dir, "failure_runs").distinct())
    return stress.unseen_fault_generalization(runs, MEASUREMENTS)


def run_validation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the validation suite on a newly trained, saved and reloaded boosted model."""
    dataset_path = table_path(data_dir, "failure_runs")
    output_dir = scratch_folder(spark)
    training.train_and_evaluate(
        spark, dataset_path, output_dir, folds=0, boosted_only=True
    )
    return validation.run_validation_suite(
        spark, dataset_path, f"{output_dir}/models/{BOOSTED_TREES}", output_dir
    )


def train_early_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees on the 289 engineered features and return metrics per split."""
    folder = scratch_folder(spark)
    datasets.build_feature_table(spark, table_path(data_dir, "labelled_runs"), folder)
    return training.train_early_predictor(spark, f"{folder}/dataset", folder)


def score_raw_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the raw, unlabelled states with a saved model trained on the 289 engineered features."""
    folder = scratch_folder(spark)
    experiments.Trial.with_validation(_build_feature_table(spark, data_dir)).model.save(
        spark, f"{folder}/model"
    )
    return training.score_states(
        spark,
        table_path(data_dir, "stack_states"),
        f"{folder}/model",
        f"{folder}/scores",
    )


def predictor_lead_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the saved 289-feature model's lead time to fault onset and to failure for each labelled run."""
    folder = scratch_folder(spark)
    features_df = datasets.build_feature_table(
        spark, table_path(data_dir, "labelled_runs"), folder
    )
    experiments.Trial.with_validation(features_df).model.save(spark, f"{folder}/model")
    return validation.predictor_lead_time_report(
        spark, f"{folder}/dataset", f"{folder}/model", f"{folder}/results"
    )


def horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the same model configuration at four prediction horizons."""
    return experiments.horizon_sweep(_build_feature_table(spark, data_dir))


def top_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 engineered features by importance."""
    trial = experiments.Trial.without_validation(_build_feature_table(spark, data_dir))
    return trial.model.importances(spark, experiments.TOP_FEATURES)


def run_experiment_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four experiments on the engineered features."""
    return training.run_experiment_suite(
        spark, table_path(data_dir, "labelled_runs"), scratch_folder(spark)
    )


def run_end_to_end_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline from raw states to model validation and return its summary."""
    return study.run_study(
        spark,
        *table_paths(data_dir, "stack_states", "fault_schedule"),
        scratch_folder(spark),
    )


def _select_predictions(scored_df: DataFrame) -> DataFrame:
    predicted = raises_alarm().cast("int").alias("predicted")
    return scored_df.select(
        "run_id",
        "run_time",
        "split",
        failure_label().alias("label"),
        "pred_proba",
        predicted,
    )


def _load_failure_dataset(spark: SparkSession, data_dir: str) -> SplitDataset:
    return SplitDataset.of(read_table(spark, data_dir, "failure_runs"))


def _build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(engineer_features(read_table(spark, data_dir, "labelled_runs")))
