-- uses: measured_states
SELECT run_id, run_time,
    5 * (1.23 + 0.4 * stack_current) AS expected_voltage,
    0.95 * 5 * stack_current / (2 * 96485.33212) * 8.31446261815324 * 298.15 / 101325 * 60000 AS expected_h2,
    0.495 * expected_h2 AS expected_o2,
    if(stack_current < 0, 0, 1.2 * stack_current / 1.8) AS expected_water,
    stack_voltage - expected_voltage AS voltage_residual,
    h2_flow_rate - expected_h2 AS h2_residual,
    o2_flow_rate - expected_o2 AS o2_residual,
    water_flow - expected_water AS water_residual
FROM measured_states
