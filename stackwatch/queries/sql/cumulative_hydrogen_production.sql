-- uses: measured_states
SELECT run_id, run_time, step_seconds,
    sum(0.9 * 0.95 * 5 * coalesce(stack_current, 0) / (2 * 96485.33212) * step_seconds)
        OVER (PARTITION BY run_id ORDER BY run_time) AS captured_moles,
    captured_moles * 8.31446261815324 * 298.15 / 0.05 / 100000 AS pressure_rise_bar
FROM (
    SELECT *, coalesce(run_time - lag(run_time) OVER (PARTITION BY run_id ORDER BY run_time), 1) AS step_seconds
    FROM measured_states
)
