-- The distinct stack states with their cell columns, derived measurements and violation.
SELECT run_id, run_time,
    if(len(cell_voltages) >= 1, cell_voltages[1], 0) AS cell_1_voltage,
    if(len(cell_voltages) >= 2, cell_voltages[2], 0) AS cell_2_voltage,
    if(len(cell_voltages) >= 3, cell_voltages[3], 0) AS cell_3_voltage,
    if(len(cell_voltages) >= 4, cell_voltages[4], 0) AS cell_4_voltage,
    if(len(cell_voltages) >= 5, cell_voltages[5], 0) AS cell_5_voltage,
    stack_current, stack_voltage, stack_temperature, stack_pressure,
    h2_flow_rate, o2_flow_rate, water_flow, tank_pressure,
    if(o2_flow_rate <= 0, 0, h2_flow_rate / o2_flow_rate) AS h2_o2_ratio,
    if(stack_voltage * stack_current <= 0, 0,
        (h2_flow_rate / 60 * 0.08988 * 39.4) / (stack_voltage * stack_current)) AS efficiency,
    stack_voltage * stack_current AS power,
    irradiance,
    CASE WHEN tank_pressure > 30 THEN 'over_pressure'
         WHEN water_flow < 0.5 THEN 'low_water'
         WHEN stack_voltage / 5 > 2.2 THEN 'over_voltage' END AS violation
FROM (SELECT DISTINCT * FROM stack_states)
