-- uses: run_trips
SELECT 'EL_RUN_' || s.run_id AS electrolyser_id, s.* EXCLUDE (run_id, violation),
    coalesce(f.fault, 'none') AS fault_type,
    if(f.fault IS NULL, 0, 1) AS fault_active,
    if(f.fault IS NULL, 0, coalesce(f.severity, 0.5)) AS fault_severity,
    CASE WHEN s.run_time >= t.trip_time THEN 0
         WHEN f.fault IS NOT NULL THEN greatest(0, (7200 - s.run_time) * (1 - fault_severity))
         ELSE 'inf'::DOUBLE END AS time_to_failure,
    if(s.run_time >= t.trip_time, 1, 0) AS is_tripped
FROM measured_states s
JOIN run_trips t ON t.run_id = s.run_id
LEFT JOIN fault_schedule f ON f.run_id = s.run_id AND NOT f.synthetic
    AND f.start_time <= s.run_time AND s.run_time < coalesce(f.end_time, 'inf'::DOUBLE)
QUALIFY row_number() OVER (PARTITION BY s.run_id, s.run_time ORDER BY f.start_time DESC, f.schedule_id DESC) = 1
