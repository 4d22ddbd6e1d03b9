"""Compare the logistic regression solver for large training sets with MLlib's on synthetic data."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from stackwatch.models.classifier import (
    LOGISTIC_REGRESSION,
    SMALL_SET_SETTING,
    FailureModel,
    ModelSpec,
)
from stackwatch.sources.files import Location
from tests.building import setting
from tests.test_boosting import (
    FEATURE_COLUMNS,
    make_synthetic_df,
    predict_probabilities,
)


@pytest.mark.parametrize("is_mounted", [True, False])
def test_large_training_set_converges_to_mllib_solution_in_few_iterations(
    spark, is_mounted, tmp_path, monkeypatch
):
    df = make_synthetic_df(spark, 3001)
    mllib_model = FailureModel.fit(
        df, FEATURE_COLUMNS, ModelSpec(LOGISTIC_REGRESSION, balanced=is_mounted)
    )
    monkeypatch.setattr(
        LogisticRegression,
        "fit",
        lambda *_: pytest.fail("a large set was fitted by L-BFGS"),
    )
    if not is_mounted:
        monkeypatch.setattr(Location, "mounted_path", lambda _: None)
    with setting(spark, SMALL_SET_SETTING, "100"):
        spec = ModelSpec(LOGISTIC_REGRESSION, balanced=is_mounted, max_iterations=10)
        FailureModel.fit(df, FEATURE_COLUMNS, spec).save(spark, f"{tmp_path}/model")
    model = FailureModel.load(spark, f"{tmp_path}/model")
    assert model.classifier.coefficients.toArray() == pytest.approx(
        mllib_model.classifier.coefficients.values, abs=1e-3
    )
    assert predict_probabilities(model, df) == pytest.approx(
        predict_probabilities(mllib_model, df), abs=1e-4
    )


def test_large_training_set_with_nan_features_is_rejected(spark):
    df = make_synthetic_df(spark, 400).withColumn(
        "b", F.expr("if(id = 7, double('NaN'), b)")
    )
    with setting(spark, SMALL_SET_SETTING, "100"), pytest.raises(
        ValueError, match="NaN or infinite: b"
    ):
        FailureModel.fit(df, FEATURE_COLUMNS, ModelSpec(LOGISTIC_REGRESSION))
