"""Column groups and the declared schemas of the input tables."""

CELL_COUNT = 5
CELLS = tuple(f"cell_{cell}_voltage" for cell in range(1, CELL_COUNT + 1))

# Measurements logged for each stack every second, in column order.
MEASUREMENTS = (
    *CELLS,
    "stack_current",
    "stack_voltage",
    "stack_temperature",
    "stack_pressure",
    "h2_flow_rate",
    "o2_flow_rate",
    "water_flow",
    "tank_pressure",
    "h2_o2_ratio",
    "efficiency",
    "power",
    "irradiance",
)
DERIVED_MEASUREMENTS = ("h2_o2_ratio", "efficiency", "power")
SENSORS = tuple(name for name in MEASUREMENTS if name not in DERIVED_MEASUREMENTS)

# Each unit publishes twelve sensors to the broker, and its plant publishes two more under the name PLANT.
UNIT_SENSORS = tuple(
    name for name in SENSORS if name not in ("stack_voltage", "irradiance")
)
PLANT_SENSORS = ("irradiance_1", "irradiance_2")
LIVE_SENSORS = (*UNIT_SENSORS, *PLANT_SENSORS)
WHOLE_PLANT = "PLANT"

UNIT_KEY = ("plant", "el")
ARRIVAL_ORDER = ("received_at", "message_id")
COMMAND_ARRIVAL_ORDER = ("received_at", "command_id")

RUN_COLUMNS = ("electrolyser_id", "run_id")
LABEL_COLUMNS = (
    "fault_type",
    "fault_active",
    "fault_severity",
    "time_to_failure",
    "is_tripped",
)
NO_FAULT = "none"
DEFAULT_SEVERITY = 0.5


def _double_columns_ddl(columns: tuple[str, ...]) -> str:
    return ", ".join(f"{name} double" for name in columns)


BROKER_MESSAGES = "message_id bigint, received_at timestamp, publisher string, topic string, payload string"
FAULT_COMMANDS = (
    "command_id bigint, received_at timestamp, plant string, el string, fault string, "
    "active boolean, severity double"
)
PLANT_UNITS = "el string, plant string, irradiance_sensor string"
TOPIC_GRANTS = "username string, permission string, topic_filter string"
SENSOR_CATALOG = "sensor string, topic_path string, unit string, decimals int, cell int"
FAULT_CATALOG = (
    "fault_id bigint, fault string, param_name string, severity double, param_value double, "
    "affected_cells array<int>"
)
STACK_STATES = f"run_id bigint, run_time double, cell_voltages array<double>, {_double_columns_ddl(SENSORS[CELL_COUNT:])}"
FAULT_SCHEDULE = (
    "schedule_id bigint, run_id bigint, fault string, severity double, start_time double, "
    "end_time double, synthetic boolean"
)
LABELLED_RUNS = (
    f"electrolyser_id string, run_time double, {_double_columns_ddl(MEASUREMENTS)}, fault_type string, "
    "fault_active int, fault_severity double, time_to_failure double, is_tripped int"
)
_FAILURE_LABELS_DDL = "is_tripped boolean, fault_type string, fault_severity double, time_to_failure double"
FAILURE_RUNS = f"run_id bigint, run_time double, {_double_columns_ddl(MEASUREMENTS)}, {_FAILURE_LABELS_DDL}"
FAILURE_EXPORT = f"run_time double, {_double_columns_ddl(MEASUREMENTS)}, {_FAILURE_LABELS_DDL}, run_id bigint"
FAILURE_CSV_LINES = "file_name string, line_no bigint, line_text string"
MODEL_SCORES = (
    "run_id bigint, model_name string, run_time double, fault_type string, "
    "time_to_failure double, pred_proba double"
)

TABLE_SCHEMAS = {
    "broker_messages": BROKER_MESSAGES,
    "fault_commands": FAULT_COMMANDS,
    "plant_units": PLANT_UNITS,
    "topic_grants": TOPIC_GRANTS,
    "sensor_catalog": SENSOR_CATALOG,
    "fault_catalog": FAULT_CATALOG,
    "stack_states": STACK_STATES,
    "fault_schedule": FAULT_SCHEDULE,
    "labelled_runs": LABELLED_RUNS,
    "failure_runs": FAILURE_RUNS,
    "failure_csv_lines": FAILURE_CSV_LINES,
    "model_scores": MODEL_SCORES,
}
