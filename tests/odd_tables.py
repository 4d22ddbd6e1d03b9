"""Generate small versions of all standard tables, with as many edge cases as their schemas allow.

All data is synthetic, including the usernames and corrupted payloads. It is heavily skewed towards one run,
one topic and one duplicated row, and includes tied timestamps and boundary values.
"""

import json
from pathlib import Path
from random import Random

from stackwatch.schemas import (
    CELLS,
    MEASUREMENTS,
    PLANT_SENSORS,
    TABLE_SCHEMAS,
    UNIT_SENSORS,
)
from tests.building import NOMINAL_VALUES, at, write_parquet

# Ten seconds before a UTC midnight.
START_EPOCH_SECONDS = 1_749_081_590

_EDGE_VALUES = {
    **dict.fromkeys(CELLS, (0.0, 1.0, 1.3, 1.4, 1.45, 2.2, 2.3, 2.4, 2.6)),
    "stack_current": (0.0, -0.5, 0.1, 1.0, 1.5, 2.0, 2.1, 500.0, 640.0),
    "stack_voltage": (0.0, 11.0, 11.0, 11.0, 11.5),
    "stack_temperature": (0.0, 60.0, 80.0, 81.0),
    "o2_flow_rate": (0.0, -0.01, 0.1, 0.2),
    "water_flow": (0.5, 0.5, 0.5, 0.1, 0.0),
    "tank_pressure": (-1.0, 25.0, 30.0, 30.0, 30.0, 35.0, 44.0),
}
_FAULT_PARAMETERS = {
    "membrane_pinhole": ("cell_voltage_increase", "h2_flow_multiplier"),
    "gas_crossover": ("h2_o2_ratio",),
    "cell_flooding": ("cell_voltage_drop",),
    "cell_dryout": ("cell_voltage_increase", "temp_rise_rate"),
    "pump_failure": ("water_flow_multiplier", "temp_rise_rate"),
    "dcdc_failure": ("current_multiplier",),
    "solar_transient": ("current_spike",),
    "level_sensor": ("pressure_noise",),
    "irradiance_drift": ("drift_amount",),
    "voltage_sensor_drift": ("drift_value",),
    "temp_sensor_failure": ("failure_value",),
    "loose_bolt": ("current_reduction",),
    "o2_blockage": ("o2_flow_multiplier", "pressure_rise_rate"),
    "telemetry_dropout": ("dropout_probability",),
    "over_pressure": ("pressure_spike",),
    "without_signature": ("unused",),
}
_FAULTS = (
    *_FAULT_PARAMETERS,
    "Pump_failure",
    " pump_failure",
    'odd, "quoted"',
    "none",
    "",
)
_UNITS = (("p1", "A"), ("p1", "B"), ("p10", "C"), ("p2", "silent"))
_RUN_LENGTHS = {1: 420, 2: 1, 4: 60, 5: 61, 7: 31, 8: 95, 11: 12, 5_000_000_000: 80}


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = Random(seed)
    failure_runs = _make_failure_runs(rng)
    tables = {
        "stack_states": _with_duplicates(rng, _make_states(rng)),
        "fault_schedule": _make_schedule(rng),
        "labelled_runs": _with_duplicates(rng, _make_labelled_runs(rng)),
        "failure_runs": _with_duplicates(rng, failure_runs),
        "failure_csv_lines": _with_duplicates(rng, _make_csv_lines(rng, failure_runs)),
        "model_scores": _with_duplicates(rng, _make_scores(rng)),
        "broker_messages": _make_messages(rng),
        "fault_commands": _make_commands(rng),
        "topic_grants": _make_grants(rng),
        "plant_units": [
            {"plant": plant, "el": el, "irradiance_sensor": rng.choice(PLANT_SENSORS)}
            for plant, el in _UNITS
        ],
        "sensor_catalog": [
            {
                "sensor": name,
                "topic_path": _path(name),
                "unit": "V",
                "decimals": rng.randrange(4),
                "cell": None,
            }
            for name in (*UNIT_SENSORS, *PLANT_SENSORS)
        ],
        "fault_catalog": _make_fault_catalog(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        write_parquet(output_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return [*rows, *rng.choices(rows, k=30), *[rng.choice(rows)] * (len(rows) // 2)]


def _random_value(rng: Random, name: str, edge_case_rate: float = 0.04) -> float:
    if rng.random() < edge_case_rate:
        return rng.choice(_EDGE_VALUES.get(name, (0.0,)))
    return NOMINAL_VALUES.get(name, 700.0) * rng.randrange(950, 1050) / 1000


def _random_measurements(rng: Random) -> dict:
    values = {
        name: None if rng.random() < 0.02 else _random_value(rng, name)
        for name in MEASUREMENTS
    }
    if rng.random() < 0.05:
        values.update(dict.fromkeys(CELLS, rng.choice([1.97, None])))
    return values


def _make_run_times(rng: Random) -> list[tuple[int, float, float]]:
    """Return (run_id, run_time, end_time) tuples, where end_time is the time of the run's last row."""
    rows = []
    for run_id, length in _RUN_LENGTHS.items():
        times = [float(rng.choice([0, 0, 17]))]
        while len(times) < length:
            times.append(times[-1] + rng.choice([1, 1, 1, 1, 0.25, 9]))
        rows += [(run_id, run_time, times[-1]) for run_time in times]
    return rows


def _make_states(rng: Random) -> list[dict]:
    rows = []
    for run_id, run_time, _ in _make_run_times(rng):
        values = _random_measurements(rng)
        cells = [values[name] for name in CELLS]
        edge_case_arrays = [None, [], cells[:3], [*cells, 0.5]]
        cell_voltages = rng.choice(edge_case_arrays) if rng.random() < 0.05 else cells
        rows.append(
            {
                "run_id": run_id,
                "run_time": run_time,
                "cell_voltages": cell_voltages,
                **values,
            }
        )
    return rows


def _make_schedule(rng: Random) -> list[dict]:
    rows = []
    for schedule_id in range(170):
        run_id = 1 if schedule_id < 140 else rng.choice([*_RUN_LENGTHS, 99])
        start_time = float(rng.randrange(0, 800 if run_id == 1 else 60, 4))
        rows.append(
            {
                "schedule_id": schedule_id,
                "run_id": run_id,
                "fault": rng.choice(_FAULTS),
                "severity": rng.choice([None, 0.1, 0.3, 0.42, 0.5, 0.77, 0.8, 1.3]),
                "start_time": start_time,
                "end_time": (
                    None
                    if rng.random() < 0.03
                    else start_time + rng.choice([-4, 0, 4, 8, 20, 60])
                ),
                "synthetic": rng.random() < 0.5,
            }
        )
    return rows


def _random_time_to_failure(rng: Random, time_left: float) -> float | None:
    return (
        rng.choice([None, 9999.0, float("inf")])
        if rng.random() < 0.15
        else max(time_left, 0.0)
    )


def _make_labelled_runs(rng: Random) -> list[dict]:
    labels = {"fault_active": 0, "fault_severity": 0.0, "is_tripped": 0}
    return [
        {
            "electrolyser_id": f"EL_RUN_{run_id}",
            "run_time": run_time,
            **_random_measurements(rng),
            **labels,
            "fault_type": rng.choice(_FAULTS[-6:]),
            "time_to_failure": _random_time_to_failure(rng, end_time - 5 - run_time),
        }
        for run_id, run_time, end_time in _make_run_times(rng)
    ]


def _make_failure_runs(rng: Random) -> list[dict]:
    fault_by_run = {run_id: rng.choice(_FAULTS) for run_id in _RUN_LENGTHS}
    constant_and_null_columns = {"stack_pressure": 1.2, "irradiance": None}
    return [
        {
            "run_id": run_id,
            "run_time": run_time,
            **_random_measurements(rng),
            **constant_and_null_columns,
            "is_tripped": False,
            "fault_type": fault_by_run[run_id],
            "fault_severity": 0.6,
            "time_to_failure": end_time - 1 - run_time,
        }
        for run_id, run_time, end_time in _make_run_times(rng)
    ]


def _make_csv_lines(rng: Random, failure_runs: list[dict]) -> list[dict]:
    columns = (
        "run_time",
        *MEASUREMENTS,
        "is_tripped",
        "fault_type",
        "fault_severity",
        "time_to_failure",
        "run_id",
    )
    edge_case_fields = (
        "",
        "inf",
        "NaN",
        "1e999",
        "1.5f",
        " 2",
        '"3"',
        "-.5e1",
        "7.",
        "TRUE",
        '"a,b"',
        "77",
        "9" * 20,
        '""',
    )
    lines = []
    for index in range(240):
        row = {
            **rng.choice(failure_runs[:40]),
            "fault_type": "cell_dryout",
            "run_id": rng.choice([1, 1, 3]),
        }
        fields = ["" if row[column] is None else str(row[column]) for column in columns]
        if rng.random() < 0.6:
            fields[rng.choice([0, 1, 18, 19, 20, 21, 22])] = rng.choice(
                edge_case_fields
            )
        text = ",".join(fields)
        edge_case_lines = [
            None,
            " \t",
            "timestamp,cell_1_voltage",
            text[:40],
            f"{text},1",
            f" {text}\r\n",
        ]
        text = rng.choice(edge_case_lines) if rng.random() < 0.2 else text
        lines.append(
            {
                "file_name": f"export-{index % 3}.csv",
                "line_no": index + 1,
                "line_text": text,
            }
        )
    return lines


def _make_scores(rng: Random) -> list[dict]:
    scores_by_model = {
        "eager": (None, 0.1, 0.3, 0.5, 0.7, 0.9),
        "Eager": (None, *[0.2] * 20, 0.5, 0.61),
        "mute": (None,),
    }
    return [
        {
            "run_id": run_id,
            "model_name": model,
            "run_time": run_time,
            "fault_type": rng.choice(_FAULTS),
            "time_to_failure": _random_time_to_failure(
                rng, 2 * (end_time - run_time) + 20 * (run_id % 3 - 1)
            ),
            "pred_proba": rng.choice(scores),
        }
        for model, scores in scores_by_model.items()
        for run_id, run_time, end_time in _make_run_times(rng)
    ]


def _make_fault_catalog(rng: Random) -> list[dict]:
    affected_cells = {"cell_flooding": [3, 4], "voltage_sensor_drift": [5]}
    return [
        {
            "fault_id": fault_id,
            "fault": fault,
            "param_name": param_name,
            "severity": severity,
            "param_value": rng.choice([0.03, 0.06, 1.1, 2.5]),
            "affected_cells": affected_cells.get(fault),
        }
        for fault_id, (fault, param_names) in enumerate(_FAULT_PARAMETERS.items())
        for param_name in param_names
        for severity in rng.choice([(0.5,), (0.3, 0.5, 0.8), (0.3, 0.5, 0.8)])
    ]


def _path(sensor: str) -> str:
    return sensor.replace("_", "/")


def _random_message(rng: Random) -> tuple[str, str | None, float]:
    plant, el = rng.choice(
        [*_UNITS[:3], ("p1", "A"), ("p2", "A"), ("p1", "PLANT"), ("p10", "PLANT")]
    )
    sensor = rng.choice(
        PLANT_SENSORS if el == "PLANT" else (*UNIT_SENSORS, "cell_07_voltage")
    )
    if rng.random() < 0.33:
        plant, el, sensor = "p1", "A", "stack_current"
    tick = rng.choice([*range(20), *range(24, 40), 44, 49, 53, 90])
    sent_at = START_EPOCH_SECONDS + tick + rng.choice([0, 0, 0.25, 0.000001])
    body = {"el": el, "timestamp": sent_at, "sequence_id": tick % 30}
    if rng.random() < 0.08:
        topic = f"electrolyser/{plant}/{el}/status"
        body.update(
            status=rng.choice(["OPERATIONAL", "TRIPPED", "tripped"]),
            reason=rng.choice(["x", None, 3]),
        )
    else:
        topic = f"electrolyser/{plant}/{el}/{_path(sensor)}".replace("/PLANT", "")
        body.update(
            sensor=sensor,
            value=_random_value(rng, sensor, 0.3),
            unit=rng.choice(["V", "LPM"]),
        )
    if rng.random() < 0.12:
        field = rng.choice([*body, "cell", "extra"])
        mistyped_values = [
            None,
            "1.5",
            3,
            2.5,
            True,
            [1],
            {"value": 1},
            float("nan"),
            2**63,
            -1,
            "é\n",
            2**40,
        ]
        body[field] = rng.choice(mistyped_values)
    payload = json.dumps(body)
    if rng.random() < 0.05:
        corrupted_payloads = [
            None,
            "",
            " ",
            payload[:-3],
            f"[{payload}]",
            f"{payload} x",
            payload * 2,
            f" {payload}\n",
            payload.replace('"', "'"),
        ]
        payload = rng.choice(corrupted_payloads)
    if rng.random() < 0.03:
        malformed_topics = [
            "electrolyser/p1",
            "Electrolyser/p1/A/x",
            "electrolyser/p1/status",
            "electrolyser//",
            "+/#",
        ]
        topic = rng.choice(malformed_topics)
    return topic, payload, sent_at


def _random_envelope(rng: Random) -> tuple[str, str | None, float]:
    timestamps = [
        "2025-06-04T03:40:54Z",
        "2025-06-04T03:40:54.5Z",
        "2025-02-30T00:00:00Z",
        "2025-06-04T24:00:00Z",
    ]
    metrics = {"value": 3, "unit": "°C"}
    quality = {"qos": 1, "status": "OK", "seq": 5}
    body = {
        "ts": rng.choice(timestamps),
        "site_id": "p1",
        "stack_id": "A",
        "sensor_id": "dew_point",
    }
    body.update(metrics=metrics, quality=quality)
    if rng.random() < 0.6:
        section = rng.choice([body, metrics, quality])
        section[rng.choice(list(section))] = rng.choice(
            [None, "7", 7, 1.5, [1.0], False]
        )
    payload = json.dumps(body)
    topic = rng.choice(
        ["sites/p1/envelope"] * 8 + ["sites//envelope", "sites/p1/envelope/x"]
    )
    return topic, rng.choice([payload] * 8 + [None, payload[:-1]]), START_EPOCH_SECONDS


def _make_messages(rng: Random) -> list[dict]:
    messages = [_random_message(rng) for _ in range(1500)] + [
        _random_envelope(rng) for _ in range(90)
    ]
    return [
        {
            "message_id": message_id,
            "received_at": at(int(sent_at) + rng.choice([0, 0, 1, 1, -2, 30])),
            "publisher": rng.choice(
                [None, "stranger", "probe", "probe", "gateway", "panel"]
            ),
            "topic": topic,
            "payload": payload,
        }
        for message_id, (topic, payload, sent_at) in enumerate(
            _with_duplicates(rng, messages)
        )
    ]


def _make_commands(rng: Random) -> list[dict]:
    return [
        {
            "command_id": command_id,
            "received_at": at(START_EPOCH_SECONDS + rng.randrange(-5, 70)),
            "plant": rng.choice(["p1", "p1", "p1", "p10", "p2"]),
            "el": rng.choice(["A", "A", "A", "B", "C", "PLANT", "PLANT", "a", None]),
            "fault": rng.choice([*_FAULTS, *["pump_failure"] * 12, "*", None]),
            "active": rng.choice([True, None, False]),
            "severity": rng.choice([None, 0.5, 0.0, 0.8]),
        }
        for command_id in range(500)
    ]


def _make_grants(rng: Random) -> list[dict]:
    filters = [
        *(
            "electrolyser/p1/#",
            "electrolyser/p1/A/stack/current/#",
            "+/+/+/stack/+",
            "electrolyser/+",
            "+/#",
        ),
        *(
            "electrolyser/#/A",
            "electrolyser/p1/A/status",
            "electrolyser//",
            "sites/+/envelope",
            "+",
            "",
            "nothing/#",
        ),
    ]
    grants = [
        {"username": "panel", "permission": "read", "topic_filter": pattern}
        for pattern in (*filters, "#", "#")
    ]
    for user in ("probe", "gateway"):
        write_filters = rng.sample(filters, 4)
        grants += [
            {"username": user, "permission": "write", "topic_filter": pattern}
            for pattern in write_filters
        ]
    return grants
