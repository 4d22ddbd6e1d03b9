-- uses: last_received_values
WITH shown AS (
    SELECT u.el, u.plant, v.sensor, v.value, regexp_full_match(v.sensor, 'cell_[1-5]_voltage') AS is_cell
    FROM plant_units u LEFT JOIN last_received_values v ON v.plant = u.plant
        AND v.el = if(v.sensor IN ('irradiance_1', 'irradiance_2'), 'PLANT', u.el)
)
SELECT el, plant,
    coalesce(max(value) FILTER (sensor = 'stack_current'), 0) AS stack_current,
    coalesce(sum(value) FILTER (is_cell), 0) AS stack_voltage,
    coalesce(max(value) FILTER (sensor = 'stack_temperature'), 0) AS stack_temperature,
    coalesce(max(value) FILTER (sensor = 'h2_flow_rate'), 0) AS h2_flow_rate,
    coalesce(max(value) FILTER (sensor = 'o2_flow_rate'), 0) AS o2_flow_rate,
    coalesce(max(value) FILTER (sensor = 'water_flow'), 0) AS water_flow,
    coalesce(max(value) FILTER (sensor = 'tank_pressure'), 0) AS tank_pressure,
    coalesce(max(value) FILTER (sensor = 'irradiance_1'), 0) AS irradiance_1,
    coalesce(max(value) FILTER (sensor = 'irradiance_2'), 0) AS irradiance_2,
    least(100, greatest(0, 100 * tank_pressure / 40)) AS tank_fill_percent,
    stack_current > 0.1 AS is_running,
    stack_temperature > 80 OR tank_pressure > 35 OR count(*) FILTER (is_cell AND (value > 2.3 OR value < 1.3)) > 0
        AS is_fault,
    is_fault AND water_flow < 0.1 AS pump_fault,
    water_flow > 0.1 AS water_flowing, h2_flow_rate > 0.1 AS h2_flowing, o2_flow_rate > 0.1 AS o2_flowing
FROM shown GROUP BY el, plant
