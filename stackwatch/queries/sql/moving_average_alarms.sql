SELECT run_id, run_time,
    CASE WHEN count(stack_current) OVER w = 30 THEN avg(stack_current) OVER w END AS moving_mean,
    CASE WHEN count(stack_current) OVER w = 30 THEN stddev_samp(stack_current) OVER w END AS moving_std,
    coalesce(stack_current > min(stack_current) OVER w AND stack_current > moving_mean + 2 * moving_std, false) AS alarm
FROM (SELECT DISTINCT * FROM failure_runs)
WINDOW w AS (PARTITION BY run_id ORDER BY run_time ROWS 29 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY run_time) > 30
