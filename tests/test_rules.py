"""Boundary tests for every fixed threshold, with a hand-written case on each side."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.functions.rules import (
    AlarmRules,
    classify_cell_voltage,
    fault_signatures,
    matching_condition_names,
    unit_health_flags,
)
from stackwatch.sources.tables import create_small_dataframe
from tests.building import NOMINAL_VALUES, to_records

HEALTHY_READINGS = {**NOMINAL_VALUES, "irradiance_1": 800.0, "irradiance_2": 800.0}


def assert_threshold_boundaries(
    spark, flags: dict[str, Column], cases: list[tuple[str, str, float, float | None]]
) -> None:
    """Check each (flag, sensor, trigger value, near miss) case: on a healthy unit, only the trigger raises the flag."""
    rows = [
        {**HEALTHY_READINGS, sensor: value, "flag": flag, "raised": should_trigger}
        for flag, sensor, trigger_value, near_miss in cases
        for value, should_trigger in ((trigger_value, True), (near_miss, False))
    ]
    df = create_small_dataframe(
        spark,
        rows,
        f"{' double, '.join(HEALTHY_READINGS)} double, flag string, raised boolean",
    )
    assert (
        to_records(
            df.filter(
                F.array_contains(matching_condition_names(flags), F.col("flag"))
                != F.col("raised")
            )
        )
        == []
    )


def test_fault_signatures(spark):
    cases = [
        ("membrane_pinhole", "cell_1_voltage", 2.26, 2.24),
        ("gas_crossover", "h2_flow_rate", 0.071, 0.070),
        ("gas_crossover", "h2_flow_rate", 0.060, 0.061),
        ("cell_flooding", "cell_3_voltage", 1.44, 1.45),
        ("cell_dryout", "cell_1_voltage", 2.21, 2.2),
        ("pump_failure", "water_flow", 0.09, 0.1),
        ("dcdc_failure", "stack_current", 0.09, 0.1),
        ("solar_transient", "stack_current", 500.1, 500.0),
        ("level_sensor", "tank_pressure", 0.0, None),
        ("irradiance_drift", "irradiance_2", 950.1, 950.0),
        ("voltage_sensor_drift", "cell_5_voltage", 0.0, 0.001),
        ("temp_sensor_failure", "stack_temperature", 0.0, None),
        ("loose_bolt", "stack_current", 1.49, 1.5),
        ("loose_bolt", "stack_current", 0.11, 0.1),
        ("o2_blockage", "o2_flow_rate", 0.09, 0.1),
        ("over_pressure", "tank_pressure", 35.1, 35.0),
    ]
    assert {case[0] for case in cases} == set(fault_signatures())
    assert_threshold_boundaries(spark, fault_signatures(), cases)


def test_alarm_rules(spark):
    cases = [
        ("high_current", "stack_current", 2.01, 2.0),
        ("high_temperature", "stack_temperature", 60.1, 60.0),
        ("high_pressure", "tank_pressure", 25.1, 25.0),
        ("wide_spread", "cell_2_voltage", 1.44, 1.46),
    ]
    assert_threshold_boundaries(spark, AlarmRules().flags(), cases)


def test_unit_health_flags(spark):
    cases = [
        ("is_running", "stack_current", 0.11, 0.1),
        ("is_fault", "stack_temperature", 80.1, 80.0),
        ("is_fault", "tank_pressure", 35.1, 35.0),
        ("is_fault", "cell_4_voltage", 2.31, 2.3),
        ("is_fault", "cell_4_voltage", 1.29, None),
        ("water_flowing", "water_flow", 0.11, 0.1),
        ("h2_flowing", "h2_flow_rate", 0.11, 0.1),
        ("o2_flowing", "o2_flow_rate", 0.11, 0.1),
    ]
    assert_threshold_boundaries(spark, unit_health_flags(), cases)


def test_cell_voltage_bands(spark):
    boundaries = [
        ("error", 2.41, 2.4),
        ("error", 0.99, 1.0),
        ("warning", 2.21, 2.2),
        ("warning", 1.39, 1.4),
    ]
    band_conditions = {
        band: classify_cell_voltage(F.col("cell_1_voltage")) == band
        for band in ("warning", "error")
    }
    assert_threshold_boundaries(
        spark,
        band_conditions,
        [(band, "cell_1_voltage", *values) for band, *values in boundaries],
    )
