"""Fixed-threshold rules: safety limits, alarm rules, dashboard health flags and fault signatures."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.functions.measurements import cell_voltage_spread, gas_ratio
from stackwatch.schemas import CELL_COUNT, CELLS

OPERATIONAL, TRIPPED = "OPERATIONAL", "TRIPPED"

# Observation window for fault signatures, and the timeout after which a unit is considered silent.
OBSERVATION_SECONDS = 4
TANK_CAPACITY_BAR = 40.0


def null_to_false(condition: Column) -> Column:
    """Coalesce a nullable boolean condition to false."""
    return F.coalesce(condition, F.lit(False))


@dataclass(frozen=True)
class SafetyLimits:
    """Limits beyond which a stack trips. Nulls and values equal to a limit are not violations."""

    max_tank_pressure: float = 30.0
    min_water_flow: float = 0.5
    max_cell_voltage: float = 2.2
    cells: int = CELL_COUNT

    def violation(self) -> Column:
        """Return the name of the row's most severe limit violation, or null if there is none."""
        return (
            F.when(F.col("tank_pressure") > self.max_tank_pressure, "over_pressure")
            .when(F.col("water_flow") < self.min_water_flow, "low_water")
            .when(
                F.col("stack_voltage") / self.cells > self.max_cell_voltage,
                "over_voltage",
            )
        )


def trip_status(tripped: Column) -> Column:
    return F.when(tripped, TRIPPED).otherwise(OPERATIONAL)


@dataclass(frozen=True)
class AlarmRules:
    """Rule-based alarm thresholds for a plant without a model. These are the baseline a model must outperform."""

    max_current: float = 2.0
    max_temperature: float = 60.0
    max_tank_pressure: float = 25.0
    max_cell_spread: float = 0.5

    def flags(self, spread: Column | None = None) -> dict[str, Column]:
        """Return a boolean column per rule name. ``spread`` defaults to the spread of the five cell voltage columns."""
        return {
            "high_current": null_to_false(F.col("stack_current") > self.max_current),
            "high_temperature": null_to_false(
                F.col("stack_temperature") > self.max_temperature
            ),
            "high_pressure": null_to_false(
                F.col("tank_pressure") > self.max_tank_pressure
            ),
            "wide_spread": null_to_false(
                (cell_voltage_spread() if spread is None else spread)
                > self.max_cell_spread
            ),
        }

    def alarm(self, spread: Column | None = None) -> Column:
        return reduce(or_, self.flags(spread).values())


def unit_health_flags() -> dict[str, Column]:
    """Return the health flags for a unit's dashboard. Cells that never reported (null) do not count as faults."""
    cell_out_of_range = (F.greatest(*CELLS) > 2.3) | (F.least(*CELLS) < 1.3)
    is_fault = null_to_false(
        (F.col("stack_temperature") > 80)
        | (F.col("tank_pressure") > 35)
        | cell_out_of_range
    )
    return {
        "is_running": null_to_false(F.col("stack_current") > 0.1),
        "is_fault": is_fault,
        "pump_fault": is_fault & null_to_false(F.col("water_flow") < 0.1),
        "water_flowing": null_to_false(F.col("water_flow") > 0.1),
        "h2_flowing": null_to_false(F.col("h2_flow_rate") > 0.1),
        "o2_flowing": null_to_false(F.col("o2_flow_rate") > 0.1),
    }


def tank_fill_percent(capacity: float = TANK_CAPACITY_BAR) -> Column:
    """Return tank pressure as a percentage of capacity, clamped to [0, 100]."""
    return F.least(
        F.greatest(100 * F.col("tank_pressure") / capacity, F.lit(0.0)), F.lit(100.0)
    )


def classify_cell_voltage(voltage: Column) -> Column:
    """Classify a cell voltage as ``ok``, ``warning`` or ``error`` by its deviation from the healthy range."""
    return (
        F.when((voltage > 2.4) | (voltage < 1.0), "error")
        .when((voltage > 2.2) | (voltage < 1.4), "warning")
        .otherwise("ok")
    )


def is_current_spike(current: Column) -> Column:
    return current > 500


def fault_signatures(current_spike: Column | None = None) -> dict[str, Column]:
    """Return the detection condition for each fault, for rows with one column per sensor.

    A match is not a diagnosis: several signatures can match at once, and a healthy unit matches ``level_sensor`` and
    ``o2_blockage``. Spikes are brief, so callers that aggregate over a window can pass ``current_spike`` to indicate
    whether one occurred.
    """
    current = F.col("stack_current")
    ratio = gas_ratio()
    return {
        "membrane_pinhole": F.col("cell_1_voltage") - F.col("cell_3_voltage") > 0.3,
        "gas_crossover": F.col("h2_flow_rate").isNotNull()
        & ((ratio > 2.2) | (ratio < 1.9)),
        "cell_flooding": F.col("cell_3_voltage") < 1.45,
        "cell_dryout": F.col("cell_1_voltage") > 2.2,
        "pump_failure": F.col("water_flow") < 0.1,
        "dcdc_failure": current < 0.1,
        "solar_transient": (
            is_current_spike(current) if current_spike is None else current_spike
        ),
        "level_sensor": F.col("tank_pressure").isNotNull(),
        "irradiance_drift": F.abs(F.col("irradiance_1") - F.col("irradiance_2")) > 150,
        "voltage_sensor_drift": F.col("cell_5_voltage") == 0,
        "temp_sensor_failure": F.col("stack_temperature") == 0,
        "loose_bolt": (current > 0.1) & (current < 1.5),
        "o2_blockage": F.col("o2_flow_rate") < 0.1,
        "over_pressure": F.col("tank_pressure") > 35,
    }


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
