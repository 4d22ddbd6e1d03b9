-- The published messages apart from their payload text. Values are as recorded, beside their decimals.
-- uses: safety_trip_status
WITH ticks AS (
    SELECT *, 'EL_RUN_' || run_id AS el, row_number() OVER (PARTITION BY run_id ORDER BY run_time) - 1 AS sequence_id,
        cell_voltages[1] AS cell_1_voltage, cell_voltages[2] AS cell_2_voltage, cell_voltages[3] AS cell_3_voltage,
        cell_voltages[4] AS cell_4_voltage, cell_voltages[5] AS cell_5_voltage
    FROM (SELECT DISTINCT * FROM stack_states)
), sent AS (
    SELECT * FROM ticks UNPIVOT (value FOR sensor IN (
        cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage, stack_current,
        stack_temperature, stack_pressure, h2_flow_rate, o2_flow_rate, water_flow, tank_pressure
    ))
)
SELECT 'electrolyser/plant-A/' || el || '/' || topic_path AS topic, run_time, el, sensor, cell, unit, value, decimals,
    sequence_id
FROM sent JOIN sensor_catalog USING (sensor)
UNION ALL BY NAME
SELECT 'electrolyser/plant-A/' || el || '/status' AS topic, run_time, el, status, reason, sequence_id
FROM ticks JOIN safety_trip_status USING (run_id, run_time)
