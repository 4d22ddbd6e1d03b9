-- uses: measurement_values
WITH scaling AS (
    SELECT feature, avg(value) AS mean, if(min(value) = max(value), 1, stddev_pop(value)) AS scale
    FROM measurement_values WHERE split = 'train' GROUP BY feature
), scaled AS (
    SELECT run_id, run_time, split, feature, (value - mean) / scale AS value
    FROM measurement_values LEFT JOIN scaling USING (feature)
)
SELECT * FROM scaled PIVOT (max(value) FOR feature IN (
    cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage, stack_current, stack_voltage,
    stack_temperature, stack_pressure, h2_flow_rate, o2_flow_rate, water_flow, tank_pressure, h2_o2_ratio,
    efficiency, power, irradiance
) GROUP BY run_id, run_time, split)
