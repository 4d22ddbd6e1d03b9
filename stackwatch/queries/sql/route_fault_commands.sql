SELECT c.command_id, u.el, f.fault, c.plant, c.received_at, coalesce(c.active, true) AS active,
    if(coalesce(c.active, true), coalesce(c.severity, 0.5), 0) AS severity
FROM fault_commands c
JOIN plant_units u ON u.plant = c.plant AND c.el IN (u.el, 'PLANT')
JOIN (SELECT DISTINCT fault FROM fault_catalog) f ON c.fault = f.fault OR (c.fault = '*' AND NOT c.active)
