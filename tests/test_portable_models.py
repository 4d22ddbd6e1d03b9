"""Tests for training a user-supplied classifier and saving it as a plain MLlib pipeline."""

import json

import pytest
from pyspark.ml import PipelineModel

from stackwatch.cli import main
from stackwatch.operators.metrics import roc_auc
from stackwatch.schemas import FAILURE_RUNS, MEASUREMENTS
from stackwatch.sources.store import read_saved
from stackwatch.sources.tables import read_table
from tests.building import failure_row, to_records, write_parquet

# In each run the water flow drops as failure approaches. `irradiance` is always null and `power` is sometimes null.
RUNS = [
    failure_row(
        run,
        time,
        300.0 - time,
        water_flow=(330 - time) / 100,
        irradiance=None,
        power=time % 20 or None,
    )
    for run in range(5)
    for time in range(0, 300, 10)
]


def test_cli_fits_on_training_split_only_and_does_not_overwrite_existing_model(
    spark, tmp_path, capsys
):
    runs_with_altered_test_split = [
        row | {"water_flow": 9.0 - row["water_flow"]} if row["run_id"] == 4 else row
        for row in RUNS
    ]
    for name, rows in (("same", RUNS), ("other", runs_with_altered_test_split)):
        dataset_path = write_parquet(tmp_path / f"{name}.parquet", rows, FAILURE_RUNS)
        options = [
            "--dataset",
            dataset_path,
            "--model",
            f"{tmp_path}/{name}",
            "--horizon",
            "90",
        ]
        command = [
            "train-supplied-classifier",
            *options,
            "--classifier",
            "DecisionTreeClassifier maxDepth=1",
        ]
        assert main(command) == 0
    baseline_stages, altered_stages = (
        PipelineModel.load(f"{tmp_path}/{name}/pipeline").stages
        for name in ("same", "other")
    )
    assert baseline_stages[0].getStatement() == altered_stages[0].getStatement()
    assert (
        baseline_stages[2].toDebugString.splitlines()[1:]
        == altered_stages[2].toDebugString.splitlines()[1:]
    )

    metadata = json.loads((tmp_path / "same" / "pipeline" / "about.json").read_text())
    assert metadata == {
        "features": list(MEASUREMENTS),
        "horizon": 90,
        "model_type": "DecisionTreeClassifier",
    }
    (metrics,) = to_records(read_saved(spark, tmp_path / "same" / "metrics"))
    assert [
        metrics[name] for name in ("n_rows", "precision", "recall", "f1", "auc")
    ] == [30, 1, 1, 1, 1]
    assert main(command) == 1 and "choose a new folder" in capsys.readouterr().err
