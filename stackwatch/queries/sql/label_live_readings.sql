-- uses: align_sensor_readings, fault_active_intervals
SELECT a.el, a.event_time, a.* EXCLUDE (el, event_time), coalesce(i.fault, 'none') AS fault_type,
    coalesce(i.severity, 0) AS fault_severity, if(i.fault IS NULL, 0, 1) AS fault_active,
    (count(i.fault) OVER (PARTITION BY a.el, a.event_time))::INT AS n_active
FROM align_sensor_readings a
JOIN plant_units u ON u.plant = a.plant AND u.el = a.el
LEFT JOIN fault_active_intervals i
    ON i.el = a.el AND i.start_at <= a.event_time AND (i.end_at IS NULL OR a.event_time < i.end_at)
QUALIFY row_number() OVER (PARTITION BY a.el, a.event_time ORDER BY i.start_at DESC, i.command_id DESC) = 1
