"""Measurements derived from a stack's raw sensor readings."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from stackwatch.schemas import CELLS

# The density and the higher heating value of hydrogen.
HYDROGEN_GRAMS_PER_LITRE = 0.08988
HYDROGEN_WATT_HOURS_PER_GRAM = 39.4


def run_name() -> Column:
    """Return the unit name used to label and publish a recorded run."""
    return F.concat(F.lit("EL_RUN_"), F.col("run_id").cast("string"))


def expand_cell_voltages(cells: Sequence[str] = CELLS) -> dict[str, Column]:
    """Split ``cell_voltages`` into one column per cell. Out-of-range indices give 0, and null elements stay null."""
    num_voltages = F.array_size("cell_voltages")
    return {
        name: F.when(num_voltages > index, F.get("cell_voltages", index)).otherwise(0.0)
        for index, name in enumerate(cells)
    }


def sum_non_null(columns: Sequence[str]) -> Column:
    """Sum the columns in order, ignoring nulls. Return null if all of them are null."""
    zero_filled = [F.coalesce(name, F.lit(0.0)) for name in columns]
    return F.when(F.coalesce(*columns).isNotNull(), reduce(add, zero_filled))


def cell_voltage_spread(cells: Sequence[str] = CELLS) -> Column:
    """Return the maximum minus the minimum cell voltage, ignoring nulls."""
    return F.greatest(*cells) - F.least(*cells)


def cell_voltage_spread_from_list() -> Column:
    """Return the maximum minus the minimum of the raw ``cell_voltages`` array, which may have any length."""
    return F.array_max("cell_voltages") - F.array_min("cell_voltages")


def power() -> Column:
    return F.col("stack_voltage") * F.col("stack_current")


def gas_ratio() -> Column:
    """Return the hydrogen-to-oxygen flow ratio: 2 for an ideal stack, and 0 when there is no oxygen flow."""
    return _divide_or_zero(F.col("h2_flow_rate"), F.col("o2_flow_rate"))


def efficiency(as_fraction: bool = False) -> Column:
    """Return the ratio of hydrogen energy output to electrical energy input, or 0 when no power is drawn.

    The default unit is watt-hours per watt-second (about 0.00022), which is what loggers record and models train on.
    Set ``as_fraction`` to get the physical efficiency instead (about 0.79).
    """
    watt_hours = (
        F.col("h2_flow_rate")
        / 60
        * HYDROGEN_GRAMS_PER_LITRE
        * HYDROGEN_WATT_HOURS_PER_GRAM
    )
    return _divide_or_zero(watt_hours * 3600 if as_fraction else watt_hours, power())


def _divide_or_zero(dividend: Column, divisor: Column) -> Column:
    return F.when(divisor <= 0, 0.0).otherwise(F.try_divide(dividend, divisor))


def derived_measurements() -> dict[str, Column]:
    """Return the three measurements that are computed rather than reported by a sensor."""
    return {"h2_o2_ratio": gas_ratio(), "efficiency": efficiency(), "power": power()}


def measurements_from_state() -> dict[str, Column]:
    """Return the columns to add to a raw stack state to get all 17 measurements."""
    return {**expand_cell_voltages(), **derived_measurements()}
