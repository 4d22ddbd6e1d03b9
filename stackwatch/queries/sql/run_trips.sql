-- uses: measured_states
SELECT run_id, min(run_time) FILTER (violation IS NOT NULL) AS trip_time
FROM measured_states GROUP BY run_id
