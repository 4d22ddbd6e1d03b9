SELECT electrolyser_id, run_time,
    run_time - min(run_time) OVER run AS time_since_start,
    sin(2 * pi() * run_time / 600) AS time_sin, cos(2 * pi() * run_time / 600) AS time_cos,
    efficiency - avg(efficiency) OVER (run ROWS 29 PRECEDING) AS efficiency_deviation,
    abs(h2_o2_ratio - 2) AS h2_o2_ratio_deviation, stack_current / 5 AS current_density,
    1.23 * 5 / nullif(stack_voltage, 0) AS voltage_efficiency,
    stack_temperature - lag(stack_temperature) OVER run AS temp_gradient,
    tank_pressure - lag(tank_pressure) OVER run AS pressure_gradient,
    abs(h2_flow_rate - 2 * o2_flow_rate) AS flow_imbalance,
    power / nullif(stack_voltage * stack_current + 1e-6, 0) AS power_factor
FROM (SELECT DISTINCT * FROM labelled_runs)
WINDOW run AS (PARTITION BY electrolyser_id ORDER BY run_time)
