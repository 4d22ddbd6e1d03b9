-- uses: measured_states
SELECT run_id, if(count(violation) > 0, 'TRIPPED', 'OPERATIONAL') AS status,
    min(run_time) FILTER (violation IS NOT NULL) AS trip_time,
    first(violation ORDER BY run_time) FILTER (violation IS NOT NULL) AS first_reason,
    last(violation ORDER BY run_time) FILTER (violation IS NOT NULL) AS reason,
    max(run_time) AS last_time
FROM measured_states GROUP BY run_id
