-- uses: numbered_failure_rows, quantile_alarms, moving_average_alarms
WITH alarms AS (
    SELECT 'rules' AS detector, run_id, run_time,
        coalesce(stack_current > 2.0 OR stack_temperature > 60 OR tank_pressure > 25
            OR greatest(*COLUMNS('^cell_')) - least(*COLUMNS('^cell_')) > 0.5, false) AS alarm
    FROM numbered_failure_rows
    UNION ALL SELECT 'quantile', run_id, run_time, alarm FROM quantile_alarms
    UNION ALL SELECT 'moving_average', run_id, run_time, alarm FROM moving_average_alarms
)
SELECT detector, count(*) AS n_rows,
    count(*) FILTER (alarm AND label = 1) AS tp, count(*) FILTER (alarm AND label = 0) AS fp,
    count(*) FILTER (NOT alarm AND label = 1) AS fn, count(*) FILTER (NOT alarm AND label = 0) AS tn,
    if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM alarms JOIN numbered_failure_rows USING (run_id, run_time) GROUP BY detector
