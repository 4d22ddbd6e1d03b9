-- uses: merge_failure_exports
WITH steps AS (
    SELECT *, run_time - lag(run_time) OVER (PARTITION BY run_id ORDER BY run_time) AS step, 17 - list_count([
        cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage, stack_current, stack_voltage,
        stack_temperature, stack_pressure, h2_flow_rate, o2_flow_rate, water_flow, tank_pressure, h2_o2_ratio,
        efficiency, power, irradiance
    ]) AS n_nulls
    FROM merge_failure_exports
), runs AS (
    SELECT run_id, count(*) AS n_rows, count(*) FILTER (time_to_failure > 0 AND time_to_failure <= 60) AS positives,
        min(run_time) AS first_time, max(run_time) AS last_time, max(step) AS longest_step,
        sum(n_nulls)::BIGINT AS null_values, avg(stack_current) AS mean_current
    FROM steps GROUP BY run_id
)
SELECT unnest(['table', 'parquet', 'csv']) AS outlet, * FROM runs
