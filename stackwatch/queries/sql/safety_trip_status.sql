-- uses: measured_states
SELECT run_id, run_time, violation,
    if(count(violation) OVER w > 0, 'TRIPPED', 'OPERATIONAL') AS status,
    last_value(violation IGNORE NULLS) OVER w AS reason
FROM measured_states WINDOW w AS (PARTITION BY run_id ORDER BY run_time)
