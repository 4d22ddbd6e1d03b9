-- Every model and run, with the fault's onset if it has one.
WITH countdown AS (
    SELECT model_name, run_id, run_time, coalesce(time_to_failure, 'inf'::DOUBLE) AS time_left,
        lag(time_left) OVER (PARTITION BY model_name, run_id ORDER BY run_time) AS time_left_before
    FROM (SELECT DISTINCT * FROM model_scores)
)
SELECT model_name, run_id, min(run_time) FILTER (time_left < 1000 AND time_left < time_left_before) AS fault_onset_time
FROM countdown GROUP BY ALL
