-- uses: ingest_sensor_store
WITH instants AS (
    SELECT * FROM ingest_sensor_store PIVOT (max(value) FOR sensor IN (
        cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage, stack_current,
        stack_temperature, stack_pressure, h2_flow_rate, o2_flow_rate, water_flow, tank_pressure
    ) GROUP BY plant, el, event_time)
), known AS (
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY plant, el ORDER BY event_time)
    FROM instants WHERE list_count(list_value(*COLUMNS(* EXCLUDE (plant, el, event_time)))) > 0
)
SELECT *, list_sum([cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage]) AS stack_voltage
FROM known
