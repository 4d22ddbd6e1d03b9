SELECT run_id, run_time, quantile_cont(stack_current, 0.75) OVER () AS threshold,
    coalesce(stack_current > threshold, false) AS alarm
FROM (SELECT DISTINCT * FROM failure_runs)
