"""Tests that streaming failure risk matches batch scoring, regardless of the order and batching of readings."""

from itertools import product
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from stackwatch import schemas
from stackwatch.functions.measurements import derived_measurements
from stackwatch.models.classifier import FailureModel, ModelSpec
from stackwatch.queries.catalog import equivalent_sql
from stackwatch.sources.tables import create_small_dataframe
from stackwatch.streaming.risk import FailureRisk
from tests.building import (
    at,
    with_message_ids,
    failure_row,
    reading_message,
    to_records,
    write_parquet,
)
from tests.comparing import assert_same_rows, run_sql

SECONDS_PER_DAY = 86_400
UNITS = [
    {"el": "EL1", "plant": "north", "irradiance_sensor": "irradiance_1"},
    {"el": "EL2", "plant": "north", "irradiance_sensor": "irradiance_2"},
    {"el": "EL3", "plant": "south", "irradiance_sensor": "irradiance_1"},
]
ALIGNED_WITH_IRRADIANCE_SQL = f"""
    SELECT unit.* EXCLUDE (irradiance_sensor), sun.value AS irradiance
    FROM (FROM ({equivalent_sql("align_sensor_readings")}) JOIN plant_units USING (plant, el)) unit
    ASOF LEFT JOIN (FROM ({equivalent_sql("ingest_sensor_store")}) WHERE el = 'PLANT') sun
        ON sun.plant = unit.plant AND sun.sensor = unit.irradiance_sensor AND sun.event_time <= unit.event_time
"""


@pytest.fixture(scope="module")
def model(spark) -> FailureModel:
    rows = [
        failure_row(0, time, 200 - time, water_flow=2 - time / 100)
        for time in range(200)
    ]
    runs_df = create_small_dataframe(spark, rows, schemas.FAILURE_RUNS)
    return FailureModel.fit(runs_df, schemas.MEASUREMENTS, ModelSpec(trees=2, depth=2))


@pytest.fixture
def arguments(spark, model, tmp_path) -> tuple:
    model.save(spark, f"{tmp_path}/model")
    units_path = write_parquet(
        tmp_path / "plant_units.parquet", UNITS, schemas.PLANT_UNITS
    )
    return spark, f"{tmp_path}/store", units_path, f"{tmp_path}/model"


def make_sparse_readings(rng: Random, count: int) -> list[dict]:
    """Generate sparse readings over three days to exercise corrections and forward-filling across many periods."""
    unit_sensors = list(
        product(
            ("EL1", "EL2", "EL3"), ("water_flow", "stack_current", "cell_2_voltage")
        )
    )
    unit_sensors += [
        ("PLANT", "irradiance_1"),
        ("PLANT", "irradiance_2"),
        ("EL1", "unknown"),
    ]
    times = [
        day * SECONDS_PER_DAY + 60 * minute + second
        for day in range(3)
        for minute in range(-8, 8)
        for second in (0, 1, 59.5)
    ]
    plants = ("north", "north", "south")
    return [
        reading_message(
            SECONDS_PER_DAY + rng.choice(times),
            sensor,
            rng.uniform(0, 2),
            el,
            rng.choice(plants),
        )
        for el, sensor in rng.choices(unit_sensors, k=count)
    ]


def test_late_and_corrected_readings_update_scores_after_crash_recovery(
    spark, model, arguments, tmp_path
):
    rng = Random(3)
    landing_dir = tmp_path / "broker_messages.parquet"
    paths = (str(landing_dir), f"{tmp_path}/checkpoint")

    def write_batch(batch_id: int, messages: list[dict]) -> None:
        write_parquet(
            landing_dir / f"{batch_id}.parquet",
            with_message_ids(messages, 1000 * batch_id),
            schemas.BROKER_MESSAGES,
        )

    class CrashingFailureRisk(FailureRisk):
        def _revised_rows(self, *_):
            raise RuntimeError("stopped by the test")

    # The truncated payload is synthetic.
    malformed_message = {
        **reading_message(SECONDS_PER_DAY, "water_flow", 1.0),
        "payload": '{"el": "EL',
    }
    write_batch(
        0,
        [
            *make_sparse_readings(rng, 400),
            reading_message(SECONDS_PER_DAY, "water_flow", 1.9),
            malformed_message,
        ],
    )
    FailureRisk(*arguments).run(*paths)
    corrected_message = reading_message(SECONDS_PER_DAY, "water_flow", 0.1)
    late_message = reading_message(5, "tank_pressure", 7.0, "EL2")
    write_batch(1, [*make_sparse_readings(rng, 8), corrected_message, late_message])
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        CrashingFailureRisk(*arguments).run(*paths)
    write_batch(
        2,
        [
            reading_message(2.5 * SECONDS_PER_DAY, "irradiance_1", 640.0, "PLANT"),
            reading_message(9 * SECONDS_PER_DAY, "stack_current", 1.0, "EL2"),
        ],
    )
    actual = FailureRisk(*arguments).run(*paths, files_per_batch=1).toArrow()

    aligned_df = spark.createDataFrame(run_sql(ALIGNED_WITH_IRRADIANCE_SQL, tmp_path))
    scored_df = model.score(aligned_df.withColumns(derived_measurements()))
    assert_same_rows(actual, scored_df.selectExpr("*", "pred_proba > 0.5 AS alarm"))
    assert set(actual["alarm"].to_pylist()) == {True, False}


def test_late_reading_rescores_only_affected_periods(spark, arguments, tmp_path):
    view = FailureRisk(*arguments)
    history = [
        reading_message(time, "water_flow", 1.5) for time in range(0, 36_000, 10)
    ]
    for batch_id, messages in enumerate(
        (history, [reading_message(1205, "water_flow", 0.2)])
    ):
        batch_path = write_parquet(
            tmp_path / str(batch_id),
            with_message_ids(messages, 10_000 * batch_id),
            schemas.BROKER_MESSAGES,
        )
        view.absorb(view.transform(spark.read.parquet(batch_path)))
    rewritten_rows = to_records(
        spark.read.parquet(view.table.folder).filter("_write = 1"), "event_time"
    )
    assert [row["event_time"] for row in rewritten_rows] == [
        at(time) for time in sorted([1205, *range(1200, 1440, 10)])
    ]
    assert [row["event_time"] for row in rewritten_rows if row["alarm"]] == [at(1205)]
