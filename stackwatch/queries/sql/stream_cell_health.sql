-- uses: last_received_values
SELECT u.el, cell, u.plant, coalesce(value, 0) AS voltage, value IS NOT NULL AS seen,
    CASE WHEN voltage > 2.4 OR voltage < 1.0 THEN 'error' WHEN voltage > 2.2 OR voltage < 1.4 THEN 'warning'
         ELSE 'ok' END AS band
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS cell FROM plant_units) u
LEFT JOIN last_received_values v ON v.plant = u.plant AND v.el = u.el AND v.sensor = 'cell_' || cell || '_voltage'
