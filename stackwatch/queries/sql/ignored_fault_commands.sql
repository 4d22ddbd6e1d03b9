-- uses: route_fault_commands
SELECT *, if(EXISTS (SELECT 1 FROM plant_units u WHERE u.plant = c.plant AND c.el IN (u.el, 'PLANT')),
    'unknown_fault', 'unknown_unit') AS reason
FROM fault_commands c ANTI JOIN route_fault_commands USING (command_id)
