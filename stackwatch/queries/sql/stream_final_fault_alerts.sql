-- uses: timely_deliveries
WITH counted AS (
    SELECT *, make_timestamptz(epoch_us(event_time) // 4000000 * 4000000) AS window_start
    FROM timely_deliveries WHERE NOT is_status
    QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY received_at, message_id) = 1
), totals AS (
    SELECT plant, el, window_start, count(*) AS n_readings, max(value) FILTER (sensor = 'stack_current') AS peak_current
    FROM counted GROUP BY ALL
), last_values AS (
    SELECT plant, el, window_start, sensor, last(value ORDER BY event_time, received_at, message_id) AS last_value
    FROM counted GROUP BY ALL
), periods AS (
    SELECT * FROM last_values PIVOT (max(last_value) FOR sensor IN (
        cell_1_voltage, cell_3_voltage, cell_5_voltage, stack_current, stack_temperature,
        h2_flow_rate, o2_flow_rate, water_flow, tank_pressure, irradiance_1, irradiance_2
    ) GROUP BY plant, el, window_start)
), matched AS (
    SELECT plant, el, window_start, unnest([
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
    ]) AS fault, n_readings
    FROM periods JOIN totals USING (plant, el, window_start)
)
SELECT * FROM matched WHERE fault IS NOT NULL
