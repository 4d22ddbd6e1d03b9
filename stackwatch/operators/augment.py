"""Training data augmentation: add sensor noise and inject synthetic faults into healthy rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwatch.functions.measurements import expand_cell_voltages
from stackwatch.functions.physics import REVERSIBLE_CELL_VOLTAGE, StackDesign
from stackwatch.functions.randomness import (
    DEFAULT_SEED,
    row_seed,
    standard_normal,
    uniform,
)
from stackwatch.functions.rules import SafetyLimits, null_to_false
from stackwatch.operators.joins import lookup_join
from stackwatch.operators.labelling import (
    cover_states,
    label_states,
    with_default_severity,
)
from stackwatch.operators.relational import row_key
from stackwatch.schemas import CELLS, NO_FAULT, SENSORS
from stackwatch.sources.scratch import materialize

NOISE_TARGET_SENSORS = tuple(name for name in SENSORS if name != "irradiance")
ELECTRICAL_SENSORS = (*CELLS, "stack_current", "stack_voltage")
PROCESS_SENSORS = tuple(name for name in SENSORS if name not in ELECTRICAL_SENSORS)

# Catalogue parameters used by the fault effects below.
_FAULT_PARAMETER_NAMES = (
    "cell_voltage_increase",
    "h2_flow_multiplier",
    "h2_o2_ratio",
    "cell_voltage_drop",
    "temp_rise_rate",
    "water_flow_multiplier",
    "current_multiplier",
    "current_spike",
    "pressure_noise",
    "drift_amount",
    "drift_value",
    "failure_value",
    "current_reduction",
    "o2_flow_multiplier",
    "pressure_rise_rate",
    "pressure_spike",
)


def add_sensor_noise(
    runs: DataFrame,
    relative_std: float = 0.02,
    seed: int = DEFAULT_SEED,
    sensors: Sequence[str] = NOISE_TARGET_SENSORS,
) -> DataFrame:
    """Deduplicate rows and multiply each sensor value by an independent Gaussian factor with mean 1."""
    return _add_noise(runs.distinct(), relative_std, seed, sensors)


def _add_noise(
    df: DataFrame, relative_std: float, seed: int, sensors: Sequence[str]
) -> DataFrame:
    noisy_cols = {
        name: F.col(name) * (1 + relative_std * standard_normal(F.col("_seed"), name))
        for name in sensors
    }
    return (
        df.withColumn("_seed", row_seed(seed, row_key(df)))
        .withColumns(noisy_cols)
        .drop("_seed")
    )


def interpolate_fault_parameters(schedule: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return one row per schedule entry and fault parameter, evaluated at the entry's severity.

    Values are linearly interpolated between the catalogue's knots and clamped outside their range. An entry
    with an unknown fault produces one row with a null parameter.
    """
    curve_window = Window.partitionBy("fault", "param_name").orderBy("severity")
    segments = catalog.select(
        "fault",
        "param_name",
        "affected_cells",
        F.col("severity").alias("_knot"),
        F.col("param_value").alias("_value"),
        (F.row_number().over(curve_window) == 1).alias("_is_lowest"),
        F.lead("severity").over(curve_window).alias("_next_knot"),
        F.lead("param_value").over(curve_window).alias("_next_value"),
    )
    severity = F.col("severity")
    knot = F.col("_knot")
    value = F.col("_value")
    out_of_range = null_to_false(
        ~F.col("_is_lowest") & (severity < knot)
    ) | null_to_false(severity >= F.col("_next_knot"))
    fraction = F.try_divide(
        F.greatest(severity, knot) - knot, F.col("_next_knot") - knot
    )
    interpolated = F.coalesce(value + (F.col("_next_value") - value) * fraction, value)
    return (
        lookup_join(
            with_default_severity(schedule),
            segments,
            ["fault"],
            spread_by=["schedule_id"],
            how="left",
        )
        .filter(~out_of_range)
        .select(
            *schedule.columns,
            "affected_cells",
            "param_name",
            interpolated.alias("param_value"),
        )
    )


def overlay_faults(
    states: DataFrame,
    schedule: DataFrame,
    catalog: DataFrame,
    sensors: Sequence[str] = SENSORS,
    seed: int = DEFAULT_SEED,
    design: StackDesign = StackDesign(),
) -> DataFrame:
    """Deduplicate states and apply the schedule's synthetic faults to the selected sensors.

    The latest entry that covers a row applies, and no effect carries over to another row. Rows covered by
    ``telemetry_dropout`` are dropped. If tank pressure is selected, the output also includes
    ``tank_pressure_shown``, the value that a faulty level sensor would display.
    """
    entries = (
        interpolate_fault_parameters(schedule.filter("synthetic"), catalog)
        .groupBy(
            "run_id", "schedule_id", "fault", "start_time", "end_time", "affected_cells"
        )
        .agg(
            *[
                F.expr(
                    f"max(param_value) FILTER (WHERE param_name = '{name}') AS {name}"
                )
                for name in _FAULT_PARAMETER_NAMES
            ]
        )
    )
    df = cover_states(states, materialize(entries)).withColumns(
        {
            **expand_cell_voltages(),
            "fault_type": F.coalesce("cover.fault", F.lit(NO_FAULT)),
        }
    )
    fault = F.col("fault_type")
    effects = _fault_effects(F.col("cover"), design)
    sensor_cols = {name: F.col(name) for name in sensors}
    for fault_name, overrides in effects.items():
        for name in overrides.keys() & sensor_cols.keys():
            sensor_cols[name] = F.when(fault == fault_name, overrides[name]).otherwise(
                sensor_cols[name]
            )
    if "tank_pressure" in sensor_cols:
        noise_factor = (
            2 * uniform(row_seed(seed, ["run_id", "run_time"]), "level sensor") - 1
        )
        error = F.when(
            fault == "level_sensor", noise_factor * F.col("cover.pressure_noise")
        ).otherwise(0.0)
        sensor_cols["tank_pressure_shown"] = sensor_cols["tank_pressure"] + error
    return df.filter(fault != "telemetry_dropout").select(
        "run_id",
        "run_time",
        fault,
        *[value.alias(name) for name, value in sensor_cols.items()],
    )


def build_augmented_training_set(
    states: DataFrame,
    schedule: DataFrame,
    catalog: DataFrame,
    relative_std: float = 0.02,
    seed: int = DEFAULT_SEED,
    limits: SafetyLimits = SafetyLimits(),
) -> DataFrame:
    """Inject the synthetic faults, label them as real faults, and add sensor noise."""
    injected = overlay_faults(states, schedule, catalog, seed=seed).withColumns(
        {
            "cell_voltages": F.array(*CELLS),
            "tank_pressure": F.col("tank_pressure_shown"),
        }
    )
    schedule_as_real = schedule.withColumn("synthetic", F.lit(False))
    labelled = label_states(
        materialize(injected.select(*states.columns)), schedule_as_real, limits=limits
    )
    return _add_noise(labelled, relative_std, seed, NOISE_TARGET_SENSORS)


def _fault_effects(entry: Column, design: StackDesign) -> dict[str, dict[str, Column]]:
    """Map each fault to the replacement expressions for the sensors it affects."""
    current = F.col("stack_current")
    elapsed = F.col("run_time") - entry["start_time"]
    elevated_temperature = (
        F.col("stack_temperature") + entry["temp_rise_rate"] * elapsed
    )
    voltage_increase = entry["cell_voltage_increase"]
    is_unpowered = entry["current_multiplier"] < 0.1
    is_spiking = F.pmod("run_time", F.lit(2.0)) < 0.5
    reduced_current = current * entry["current_reduction"]

    def set_if(condition: Column, name: str, value: Column | float) -> Column:
        return F.when(condition, value).otherwise(F.col(name))

    def set_affected_cells(value: Column) -> dict[str, Column]:
        return {
            name: set_if(F.array_contains(entry["affected_cells"], number), name, value)
            for number, name in enumerate(CELLS, start=1)
        }

    return {
        "membrane_pinhole": {
            "cell_1_voltage": F.col("cell_1_voltage") + voltage_increase,
            "cell_2_voltage": F.col("cell_2_voltage") + 0.8 * voltage_increase,
            "h2_flow_rate": F.col("h2_flow_rate") * entry["h2_flow_multiplier"],
        },
        "gas_crossover": {
            "o2_flow_rate": F.try_divide("h2_flow_rate", entry["h2_o2_ratio"])
        },
        "cell_flooding": set_affected_cells(entry["cell_voltage_drop"]),
        "cell_dryout": {
            **{
                name: set_if(F.col(name) < voltage_increase, name, voltage_increase)
                for name in CELLS
            },
            "stack_temperature": elevated_temperature,
        },
        "pump_failure": {
            "water_flow": F.col("water_flow") * entry["water_flow_multiplier"],
            "stack_temperature": set_if(
                current > 1, "stack_temperature", elevated_temperature
            ),
        },
        "dcdc_failure": {
            **{
                name: set_if(is_unpowered, name, REVERSIBLE_CELL_VOLTAGE)
                for name in CELLS
            },
            "stack_current": current * entry["current_multiplier"],
            "stack_voltage": set_if(
                is_unpowered, "stack_voltage", design.cells * REVERSIBLE_CELL_VOLTAGE
            ),
        },
        "solar_transient": {
            "stack_current": set_if(is_spiking, "stack_current", entry["current_spike"])
        },
        "irradiance_drift": {"irradiance": F.col("irradiance") + entry["drift_amount"]},
        "voltage_sensor_drift": set_affected_cells(entry["drift_value"]),
        "temp_sensor_failure": {"stack_temperature": entry["failure_value"]},
        "loose_bolt": {
            **dict.fromkeys(CELLS, design.cell_voltage(reduced_current)),
            "stack_current": reduced_current,
            "stack_voltage": design.stack_voltage(reduced_current),
        },
        "o2_blockage": {
            "o2_flow_rate": F.col("o2_flow_rate") * entry["o2_flow_multiplier"],
            "stack_pressure": F.col("stack_pressure")
            + entry["pressure_rise_rate"] * elapsed,
        },
        "over_pressure": dict.fromkeys(
            ("tank_pressure", "stack_pressure"), entry["pressure_spike"]
        ),
    }
