-- uses: route_fault_commands
SELECT el, fault, plant, severity, received_at AS set_at, command_id FROM route_fault_commands
QUALIFY row_number() OVER (PARTITION BY el, fault ORDER BY received_at DESC, command_id DESC) = 1 AND active
