-- Each state with the synthetic entry that applies to it and that entry's parameters p.
-- uses: measured_states, severity_parameter_lookup
WITH parameters AS (
    SELECT schedule_id, map(list(param_name), list(param_value)) AS p
    FROM severity_parameter_lookup WHERE param_name IS NOT NULL GROUP BY schedule_id
)
SELECT s.*, coalesce(f.fault, 'none') AS fault_type, s.run_time - f.start_time AS elapsed, p, affected_cells
FROM measured_states s
LEFT JOIN fault_schedule f ON f.run_id = s.run_id AND f.synthetic
    AND f.start_time <= s.run_time AND s.run_time < coalesce(f.end_time, 'inf'::DOUBLE)
LEFT JOIN parameters USING (schedule_id)
LEFT JOIN (SELECT DISTINCT fault, affected_cells FROM fault_catalog) c ON c.fault = f.fault
QUALIFY row_number() OVER (PARTITION BY s.run_id, s.run_time ORDER BY f.start_time DESC, f.schedule_id DESC) = 1
    AND fault_type <> 'telemetry_dropout'
