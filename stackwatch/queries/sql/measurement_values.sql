-- uses: numbered_failure_rows
SELECT run_id, run_time, split, label, feature, value
FROM numbered_failure_rows UNPIVOT INCLUDE NULLS (value FOR feature IN (
    cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage, stack_current, stack_voltage,
    stack_temperature, stack_pressure, h2_flow_rate, o2_flow_rate, water_flow, tank_pressure, h2_o2_ratio,
    efficiency, power, irradiance
))
