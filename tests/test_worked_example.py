"""Test queries against hand-calculated results for a small plant dataset. Times are Unix seconds."""

from datetime import datetime

import pytest

from stackwatch.queries.catalog import all_queries
from stackwatch.schemas import TABLE_SCHEMAS
from tests.building import (
    NOMINAL_VALUES,
    at,
    command,
    with_message_ids,
    reading_message,
    to_records,
    state,
    status_message,
    write_parquet,
)
from tests.overlapping import run_cases_concurrently


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def labelled_row(run_time: float, time_to_failure: float, **overrides) -> dict:
    return {
        "electrolyser_id": "EL_RUN_1",
        "run_time": run_time,
        "time_to_failure": time_to_failure,
        **NOMINAL_VALUES,
        **overrides,
    }


# EL1 trips on low water flow, EL2 never publishes, and EL9 is not registered.
PLANT = {
    "plant_units": table(
        "el plant irradiance_sensor",
        ("EL1", "north", "irradiance_1"),
        ("EL2", "north", "irradiance_2"),
    ),
    "broker_messages": with_message_ids(
        [
            reading_message(100, "water_flow", 1.2),
            reading_message(100, "stack_current", 600),
            reading_message(101, "stack_current", 1.8),
            reading_message(101, "cell_1_voltage", 2.35),
            reading_message(103, "water_flow", 0.05),
            {**reading_message(103, "water_flow", 0.05), "received_at": at(104)},
            status_message(105, "TRIPPED", reason="low_water"),
            {**reading_message(102, "water_flow", 0.4), "received_at": at(110)},
            reading_message(120, "stack_current", 1.0),
            reading_message(100, "irradiance_1", 700, "PLANT"),
            reading_message(100, "water_flow", 1.0, "EL9"),
        ]
    ),
    "fault_commands": [
        command(1, 100, "pump_failure"),
        command(2, 101, "pump_failure", severity=0.5),
        command(3, 102.5, "pump_failure", severity=0.8),
        command(4, 120, "*", active=False, el="PLANT"),
        command(5, 100, "solar_transient"),
        command(6, 100, "telemetry_dropout", el="PLANT"),
    ],
    "fault_catalog": table(
        "fault param_name severity param_value",
        ("pump_failure", "flow_multiplier", 0.3, 0.5),
        ("pump_failure", "flow_multiplier", 0.5, 0.2),
        ("pump_failure", "flow_multiplier", 0.8, 0.0),
        ("solar_transient", "current_spike", 0.5, 600),
        ("telemetry_dropout", "dropout_rate", 0.5, 1),
        ("loose_bolt", "current_reduction", 0.5, 0.5),
        ("membrane_pinhole", "cell_voltage_increase", 0.5, 0.5),
    ),
    "stack_states": [
        *(
            state(1, 0),
            *[state(1, 1, stack_current=2.5)] * 2,
            state(1, 4, water_flow=0.45, stack_current=None),
        ),
        *(state(2, 0, tank_pressure=29), state(2, 2, tank_pressure=31)),
        state(3, 0),
        *(state(4, 0), state(4, 1, stack_voltage=10.9)),
    ],
    "fault_schedule": table(
        "schedule_id run_id fault severity start_time synthetic",
        (1, 1, "pump_failure", 0.4, 0, False),
        (2, 4, "pump_failure", 0.9, 0, False),
        (3, 3, "loose_bolt", None, 0, True),
        (4, 2, "membrane_pinhole", 0.1, 2, True),
        (5, 9, "unlisted", None, 0, False),
    ),
    "labelled_runs": [
        labelled_row(0, float("inf")),
        labelled_row(1, 120, stack_current=2.0),
        labelled_row(2, 60, stack_current=2.1),
        *[labelled_row(3, 30, cell_1_voltage=None, cell_2_voltage=1.4)] * 2,
        labelled_row(4, 0, stack_temperature=61, tank_pressure=26),
    ],
    "model_scores": table(
        "model_name run_id run_time time_to_failure pred_proba",
        *[
            ("trees", lead_time, 100 - lead_time, None, 0.6)
            for lead_time in (1, 2, 3, 4, 50)
        ],
        *[("trees", lead_time, 100, 30, 0.3) for lead_time in (1, 2, 3, 4, 50)],
        ("trees", 0, 0, None, 0.5),
    ),
}

# Query name -> (filter condition, selected columns, expected rows).
EXPECTED = {
    "run_plant_monitoring": (
        "true",
        "n_messages n_readings n_points n_units running_units error_cells tripped_units silent_units active_faults",
        [(11, 10, 9, 2, 1, 9, 1, 1, 0)],
    ),
    "rebuild_with_safety_limits": (
        "true",
        "run_id trip_time first_reason tripped_rows training_rows standard_trip_time trip_change",
        [
            (1, None, None, 0, 0, 4, "gone"),
            (2, 0, "over_pressure", 2, 0, 2, "earlier"),
            (3, None, None, 0, 0, None, "never"),
            (4, 1, "over_voltage", 1, 1, None, "new"),
        ],
    ),
    "match_fault_signatures": (
        "true",
        "fault event_time",
        [
            *[("cell_dryout", time) for time in (101, 102, 103, 120)],
            *[
                ("loose_bolt", 120),
                ("pump_failure", 103),
                ("pump_failure", 120),
                ("solar_transient", 100),
            ],
        ],
    ),
    "evaluate_fault_signatures": (
        "tn < 5",
        "fault tp fp fn tn n_intervals detected_intervals mean_delay_seconds",
        [
            ("cell_dryout", 0, 4, 0, 1, 0, 0, None),
            ("loose_bolt", 0, 1, 0, 4, 0, 0, None),
            ("pump_failure", 1, 1, 3, 0, 2, 1, 0.5),
            ("solar_transient", 1, 0, 3, 1, 1, 1, 0),
        ],
    ),
    "verify_injected_faults": (
        "true",
        "command_id n_messages passed",
        [
            (1, 5, True),
            (2, 4, True),
            (3, 3, True),
            (5, 5, True),
            (6, 0, True),
            (6, 5, False),
        ],
    ),
    "live_unit_dashboard": (
        "true",
        "el stack_current stack_voltage water_flow irradiance_1 is_running is_fault pump_fault",
        [
            ("EL1", 1.0, 2.35, 0.4, 700, True, True, False),
            ("EL2", 0, 0, 0, 700, False, False, False),
        ],
    ),
    "stream_cell_health": (
        "cell < 3",
        "el cell voltage band",
        [
            ("EL1", 1, 2.35, "warning"),
            ("EL1", 2, 0, "error"),
            ("EL2", 1, 0, "error"),
            ("EL2", 2, 0, "error"),
        ],
    ),
    "stream_dropouts": (
        "true",
        "el silent_from silent_seconds",
        [("EL1", 105, 15), ("EL9", 100, None)],
    ),
    "stream_window_statistics": (
        "el = 'EL1'",
        "sensor window_start n_readings last_value peak_value",
        [
            ("cell_1_voltage", 100, 1, 2.35, 2.35),
            ("stack_current", 100, 2, 1.8, 600),
            ("stack_current", 120, 1, 1.0, 1.0),
            ("water_flow", 100, 3, 0.05, 1.2),
        ],
    ),
    "stream_window_signatures": (
        "true",
        "window_start fault",
        [
            (100, "cell_dryout"),
            (100, "pump_failure"),
            (100, "solar_transient"),
            (120, "loose_bolt"),
        ],
    ),
    "reconcile_trip_status": (
        "true",
        "el violation_at violation reported_at delay_seconds outcome",
        [
            ("EL1", 102, "low_water", 105, 3, "confirmed"),
            ("EL9", None, None, None, None, "healthy"),
        ],
    ),
    "fault_active_intervals": (
        "true",
        "command_id severity start_at end_at",
        [
            (1, 0.5, 100, 102.5),
            (3, 0.8, 102.5, 120),
            (5, 0.5, 100, 120),
            (6, 0.5, 100, 120),
            (6, 0.5, 100, 120),
        ],
    ),
    "message_delivery_audit": (
        "n_messages > 1",
        "n_messages redeliveries out_of_order max_delay_seconds missing_sequences restarts",
        [(3, 0, 0, 0, 18, 0), (4, 1, 1, 8, 1, 0)],
    ),
    "overlay_electrical_faults": (
        "fault_type != 'none'",
        "run_id run_time cell_1_voltage cell_2_voltage stack_current stack_voltage",
        [(2, 2, 2.45, 2.35, 1.8, 9.75), (3, 0, 1.59, 1.59, 0.9, 7.95)],
    ),
    "severity_parameter_lookup": (
        "true",
        "schedule_id param_value",
        [(1, 0.35), (2, 0), (3, 0.5), (4, 0.5), (5, None)],
    ),
    "physics_residuals": (
        "run_id = 1",
        "run_time expected_h2 voltage_residual water_residual",
        [(0, 0.0650397, 0, 0), (1, 0.0903329, -1.4, -0.466667), (4, None, None, None)],
    ),
    "cumulative_hydrogen_production": (
        "run_id = 1",
        "run_time step_seconds captured_moles",
        [(0, 1, 3.987653e-5), (1, 1, 9.526059e-5), (4, 3, 9.526059e-5)],
    ),
    "rule_alarms": (
        "alarm",
        "run_time high_current high_temperature high_pressure wide_spread",
        [
            (2, True, False, False, False),
            (3, False, False, False, True),
            (4, False, True, True, False),
        ],
    ),
    "rule_warning_lead_time": (
        "true",
        "run_id trip_reason alarm_time edt status",
        [(1, "low_water", 1, 3, "early"), (2, "over_pressure", 0, 2, "early")],
    ),
    "alarm_threshold_sweep": (
        "threshold_percent IN (20, 50, 60)",
        "threshold_percent early_predictions missed_predictions mean_edt false_alarm_runs f1",
        [(20, 5, 0, 12, 1, 10 / 16), (50, 5, 0, 12, 0, 0), (60, 0, 5, 0, 0, 0)],
    ),
    "lead_time_box_stats": (
        "true",
        "n_runs q1 median_edt q3 whisker_low whisker_high low_outliers high_outliers",
        [(5, 2, 3, 4, 1, 4, 0, 1)],
    ),
    "class_balance_weights": (
        "true",
        "horizon positives negatives boost_weight positive_weight",
        [
            (30, 1, 4, 4, 2.5),
            (60, 2, 3, 1.5, 1.25),
            (120, 3, 2, 2 / 3, 5 / 6),
            (300, 3, 2, 2 / 3, 5 / 6),
        ],
    ),
    "run_yield": (
        "true",
        "fault_type total_runs tripped_runs kept_runs kept_percent",
        [(None, 4, 2, 1, 25), ("none", 2, 1, 0, 0), ("pump_failure", 2, 1, 1, 50)],
    ),
}


@pytest.fixture(scope="module")
def worked_results(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in PLANT.items():
        write_parquet(data_dir / f"{name}.parquet", rows, TABLE_SCHEMAS[name])

    def run_query(name: str) -> list[dict]:
        condition, columns, _ = EXPECTED[name]
        df = (
            all_queries()[name](spark, str(data_dir))
            .filter(condition)
            .select(columns.split())
        )
        return to_records(df.coalesce(1).sortWithinPartitions(columns.split()))

    yield from run_cases_concurrently(request, run_query)


def to_five_digits(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-5, abs=1e-12)
        if type(value) in (int, float)
        else value
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_calculated_result(worked_results, name):
    actual = [
        tuple(
            value.timestamp() if isinstance(value, datetime) else value
            for value in row.values()
        )
        for row in worked_results[name].result()
    ]
    assert actual == [tuple(map(to_five_digits, row)) for row in EXPECTED[name][2]]
