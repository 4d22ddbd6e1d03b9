WITH neighbours AS (
    SELECT s.schedule_id, c.param_name, s.run_id, s.fault, s.severity,
        max(c.severity) FILTER (c.severity <= s.severity) AS x0,
        arg_max(c.param_value, c.severity) FILTER (c.severity <= s.severity) AS y0,
        min(c.severity) FILTER (c.severity > s.severity) AS x1,
        arg_min(c.param_value, c.severity) FILTER (c.severity > s.severity) AS y1
    FROM (SELECT * REPLACE (coalesce(severity, 0.5) AS severity) FROM fault_schedule) s
    LEFT JOIN fault_catalog c ON c.fault = s.fault
    GROUP BY ALL
)
SELECT schedule_id, param_name, run_id, fault, severity,
    coalesce(y0 + (y1 - y0) * (severity - x0) / (x1 - x0), y0, y1) AS param_value
FROM neighbours
