-- uses: route_fault_commands, plant_messages
WITH observed AS (
    SELECT c.command_id, c.el, c.plant, c.fault, m.el AS sender, m.received_at, m.message_id, m.value,
        CASE WHEN NOT m.is_status AND m.el = if(m.sensor IN ('irradiance_1', 'irradiance_2'), 'PLANT', c.el)
            THEN m.sensor END AS sensor
    FROM route_fault_commands c
    LEFT JOIN (SELECT * FROM plant_messages WHERE problem IS NULL) m ON m.plant = c.plant
        AND epoch_us(m.received_at) - epoch_us(c.received_at) BETWEEN 0 AND 3999999
    WHERE c.active
), totals AS (
    SELECT command_id, el, plant, fault, count(*) FILTER (sender = el) AS n_messages,
        max(value) FILTER (sensor = 'stack_current') AS peak_current
    FROM observed GROUP BY ALL
), last_seen AS (
    SELECT command_id, el, sensor, last(value ORDER BY received_at, message_id) AS value FROM observed GROUP BY ALL
), last_values AS (
    SELECT * FROM last_seen PIVOT (max(value) FOR sensor IN (
        cell_1_voltage, cell_3_voltage, cell_5_voltage, stack_current, stack_temperature,
        h2_flow_rate, o2_flow_rate, water_flow, tank_pressure, irradiance_1, irradiance_2
    ) GROUP BY command_id, el)
)
SELECT command_id, el, plant, fault, n_messages,
    coalesce(list_contains([
        if(n_messages = 0, 'telemetry_dropout', NULL),
        if(cell_1_voltage - cell_3_voltage > 0.3, 'membrane_pinhole', NULL),
        if(if(o2_flow_rate <= 0, 0 * h2_flow_rate, h2_flow_rate / o2_flow_rate) NOT BETWEEN 1.9 AND 2.2,
            'gas_crossover', NULL),
        if(cell_3_voltage < 1.45, 'cell_flooding', NULL), if(cell_1_voltage > 2.2, 'cell_dryout', NULL),
        if(water_flow < 0.1, 'pump_failure', NULL), if(stack_current < 0.1, 'dcdc_failure', NULL),
        if(peak_current > 500, 'solar_transient', NULL), if(tank_pressure IS NOT NULL, 'level_sensor', NULL),
        if(abs(irradiance_1 - irradiance_2) > 150, 'irradiance_drift', NULL),
        if(cell_5_voltage = 0, 'voltage_sensor_drift', NULL), if(stack_temperature = 0, 'temp_sensor_failure', NULL),
        if(stack_current > 0.1 AND stack_current < 1.5, 'loose_bolt', NULL),
        if(o2_flow_rate < 0.1, 'o2_blockage', NULL), if(tank_pressure > 35, 'over_pressure', NULL)
    ], fault), false) AS passed
FROM totals JOIN last_values USING (command_id, el)
