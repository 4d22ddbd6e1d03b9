-- uses: route_fault_commands
WITH changes AS (
    SELECT * FROM route_fault_commands WINDOW w AS (PARTITION BY el, fault ORDER BY received_at, command_id)
    QUALIFY active <> lag(active, 1, false) OVER w OR (active AND severity <> lag(severity) OVER w)
)
SELECT command_id, el, plant, fault, severity, received_at AS start_at,
    lead(received_at) OVER (PARTITION BY el, fault ORDER BY received_at, command_id) AS end_at
FROM changes QUALIFY active
