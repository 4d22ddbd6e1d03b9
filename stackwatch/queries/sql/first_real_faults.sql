SELECT run_id, fault, coalesce(severity, 0.5) AS severity
FROM fault_schedule WHERE NOT synthetic
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY start_time, schedule_id) = 1
