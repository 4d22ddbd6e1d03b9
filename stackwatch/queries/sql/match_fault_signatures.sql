-- uses: ingest_sensor_store
WITH instants AS (
    SELECT * FROM ingest_sensor_store PIVOT (max(value) FOR sensor IN (
        cell_1_voltage, cell_3_voltage, cell_5_voltage, stack_current, stack_temperature,
        h2_flow_rate, o2_flow_rate, water_flow, tank_pressure, irradiance_1, irradiance_2
    ) GROUP BY plant, el, event_time)
), known AS (
    SELECT last_value(COLUMNS(*) IGNORE NULLS) OVER (PARTITION BY plant, el ORDER BY event_time) FROM instants
), matched AS (
    SELECT plant, el, event_time, unnest([
        if(cell_1_voltage - cell_3_voltage > 0.3, 'membrane_pinhole', NULL),
        if(if(o2_flow_rate <= 0, 0 * h2_flow_rate, h2_flow_rate / o2_flow_rate) NOT BETWEEN 1.9 AND 2.2,
            'gas_crossover', NULL),
        if(cell_3_voltage < 1.45, 'cell_flooding', NULL), if(cell_1_voltage > 2.2, 'cell_dryout', NULL),
        if(water_flow < 0.1, 'pump_failure', NULL), if(stack_current < 0.1, 'dcdc_failure', NULL),
        if(stack_current > 500, 'solar_transient', NULL), if(tank_pressure IS NOT NULL, 'level_sensor', NULL),
        if(abs(irradiance_1 - irradiance_2) > 150, 'irradiance_drift', NULL),
        if(cell_5_voltage = 0, 'voltage_sensor_drift', NULL), if(stack_temperature = 0, 'temp_sensor_failure', NULL),
        if(stack_current > 0.1 AND stack_current < 1.5, 'loose_bolt', NULL),
        if(o2_flow_rate < 0.1, 'o2_blockage', NULL), if(tank_pressure > 35, 'over_pressure', NULL)
    ]) AS fault
    FROM known
)
SELECT * FROM matched WHERE fault IS NOT NULL
