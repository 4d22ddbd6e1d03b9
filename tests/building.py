"""Test data builders and Spark configuration helpers."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stackwatch.operators.cuts import MAX_ROWS_SETTING
from stackwatch.operators.joins import MAX_BROADCAST_SETTING
from stackwatch.schemas import CELLS, DERIVED_MEASUREMENTS

# The measurements of a healthy stack.
NOMINAL_VALUES = {
    **dict.fromkeys(CELLS, 1.95),
    "stack_current": 1.8,
    "stack_voltage": 9.75,
    "stack_temperature": 45.0,
    "stack_pressure": 1.2,
    "h2_flow_rate": 0.065,
    "o2_flow_rate": 0.032,
    "water_flow": 1.2,
    "tank_pressure": 10.0,
    "h2_o2_ratio": 2.02,
    "efficiency": 0.00022,
    "power": 17.55,
    "irradiance": 800.0,
}


def at(unix_seconds: float) -> datetime:
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=unix_seconds)


def state(run_id: int, run_time: float, **values) -> dict:
    sensors = {
        name: value
        for name, value in NOMINAL_VALUES.items()
        if name not in (*CELLS, *DERIVED_MEASUREMENTS)
    }
    return {
        "run_id": run_id,
        "run_time": run_time,
        "cell_voltages": [1.95] * 5,
        **sensors,
        **values,
    }


def failure_row(run_id: int, run_time: float, time_to_failure: float, **values) -> dict:
    labels = {"is_tripped": False, "fault_type": "pump_failure", "fault_severity": 0.5}
    return {
        "run_id": run_id,
        "run_time": run_time,
        **NOMINAL_VALUES,
        **labels,
        "time_to_failure": time_to_failure,
        **values,
    }


def reading_message(
    seconds: float, sensor: str, value: float, el: str = "EL1", plant: str = "north"
) -> dict:
    """Build a sensor message to pass to ``with_message_ids``."""
    payload = {
        "el": el,
        "sensor": sensor,
        "timestamp": seconds,
        "value": value,
        "sequence_id": int(seconds),
    }
    return {
        "received_at": at(seconds),
        "topic": f"electrolyser/{plant}/{el}/{sensor}",
        "payload": json.dumps(payload),
    }


def status_message(
    seconds: float, status: str, el: str = "EL1", plant: str = "north", **extra_fields
) -> dict:
    """Build a status message to pass to ``with_message_ids``."""
    payload = {
        "el": el,
        "timestamp": seconds,
        "status": status,
        "sequence_id": int(seconds),
        **extra_fields,
    }
    return {
        "received_at": at(seconds),
        "topic": f"electrolyser/{plant}/{el}/status",
        "payload": json.dumps(payload),
    }


def with_message_ids(messages: Sequence[dict], first_id: int = 0) -> list[dict]:
    return [
        {**message, "message_id": message_id}
        for message_id, message in enumerate(messages, first_id)
    ]


def command(
    command_id: int,
    seconds: float,
    fault: str,
    active: bool = True,
    el: str = "EL1",
    **extra_fields,
) -> dict:
    target = {"plant": "north", "el": el, "fault": fault, "active": active}
    return {
        "command_id": command_id,
        "received_at": at(seconds),
        **target,
        **extra_fields,
    }


def write_source_slice(
    source_path: str, output_dir: Path, start_fraction: float, end_fraction: float
) -> None:
    """Write a slice of a table as one Parquet file to simulate arriving data. The source rows are unordered."""
    table = pq.read_table(source_path)
    start_row = int(start_fraction * len(table))
    end_row = int(end_fraction * len(table))
    output_dir.mkdir(exist_ok=True)
    pq.write_table(
        table.slice(start_row, end_row - start_row),
        output_dir / f"from-{start_row}.parquet",
    )


def write_parquet(path: Path, rows: Sequence[dict], schema: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        path,
    )
    return str(path)


def to_records(df: DataFrame, *sort_columns: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


@contextmanager
def as_if_large(spark: SparkSession, longest_series: int) -> Iterator[None]:
    """Force the large-table code paths on small inputs: split series into chunks and disable explicit lookup broadcasts."""
    with setting(spark, MAX_ROWS_SETTING, str(longest_series)), setting(
        spark, MAX_BROADCAST_SETTING, "0"
    ):
        yield
