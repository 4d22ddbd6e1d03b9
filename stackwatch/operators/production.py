"""Compare recorded stack states with a physical model of electrolysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwatch.functions.physics import StackDesign
from stackwatch.operators.series import total
from stackwatch.operators.trips import run_series


def physics_residuals(
    states: DataFrame, design: StackDesign = StackDesign()
) -> DataFrame:
    """Compute the sensor values expected from the stack current, and their residuals, for each distinct state."""
    current = F.col("stack_current")
    checks = {
        "voltage": ("stack_voltage", design.stack_voltage(current)),
        "h2": ("h2_flow_rate", design.hydrogen_flow(current)),
        "o2": ("o2_flow_rate", design.oxygen_flow(current)),
        "water": ("water_flow", design.water_flow(current)),
    }
    measured = states.select(
        "run_id", "run_time", current, *[sensor for sensor, _ in checks.values()]
    )
    return measured.distinct().select(
        "run_id",
        "run_time",
        *[expected.alias(f"expected_{name}") for name, (_, expected) in checks.items()],
        *[
            (F.col(sensor) - expected).alias(f"{name}_residual")
            for name, (sensor, expected) in checks.items()
        ],
    )


def cumulative_hydrogen(
    states: DataFrame, design: StackDesign = StackDesign(), first_step: float = 1.0
) -> DataFrame:
    """Compute the running total of captured hydrogen per run and the expected rise in tank pressure.

    Each row covers the interval since the previous row. Rows with a null current contribute nothing.
    """
    step = F.coalesce(F.col("run_time") - F.col("previous_time"), F.lit(first_step))
    produced_moles = (
        design.hydrogen_moles_per_second(F.coalesce("stack_current", F.lit(0.0))) * step
    )
    series = run_series(states.select("run_id", "run_time", "stack_current")).previous(
        previous_time="run_time"
    )
    return series.running(
        captured_moles=total(design.captured_share * produced_moles)
    ).rows.select(
        "run_id",
        "run_time",
        step.alias("step_seconds"),
        "captured_moles",
        design.tank_pressure_rise(F.col("captured_moles")).alias("pressure_rise_bar"),
    )
