WITH runs AS (
    SELECT model_name, run_id,
        coalesce(
            min(run_time) FILTER (time_to_failure = 0),
            last(CASE WHEN time_to_failure < 1000 THEN run_time + time_to_failure END ORDER BY run_time)
        ) AS failure_time,
        min(run_time) FILTER (pred_proba > 0.5) AS prediction_time
    FROM model_scores GROUP BY model_name, run_id
)
SELECT *, failure_time - prediction_time AS edt,
    CASE sign(edt) WHEN 1 THEN 'early' WHEN -1 THEN 'late' WHEN 0 THEN 'exact' ELSE 'missed' END AS status
FROM runs WHERE failure_time IS NOT NULL
