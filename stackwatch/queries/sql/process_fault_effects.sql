-- The process overlay apart from its random part, for which this gives the largest allowed error.
-- uses: synthetic_fault_rows
SELECT run_id, run_time, fault_type,
    CASE WHEN fault_type = 'cell_dryout' OR (fault_type = 'pump_failure' AND stack_current > 1)
            THEN stack_temperature + p['temp_rise_rate'] * elapsed
         WHEN fault_type = 'temp_sensor_failure' THEN p['failure_value']
         ELSE stack_temperature END AS stack_temperature,
    CASE fault_type WHEN 'o2_blockage' THEN stack_pressure + p['pressure_rise_rate'] * elapsed
         WHEN 'over_pressure' THEN p['pressure_spike'] ELSE stack_pressure END AS stack_pressure,
    if(fault_type = 'membrane_pinhole', h2_flow_rate * p['h2_flow_multiplier'], h2_flow_rate) AS h2_flow_rate,
    CASE fault_type WHEN 'gas_crossover' THEN h2_flow_rate / p['h2_o2_ratio']
         WHEN 'o2_blockage' THEN o2_flow_rate * p['o2_flow_multiplier'] ELSE o2_flow_rate END AS o2_flow_rate,
    if(fault_type = 'pump_failure', water_flow * p['water_flow_multiplier'], water_flow) AS water_flow,
    if(fault_type = 'over_pressure', p['pressure_spike'], tank_pressure) AS tank_pressure,
    if(fault_type = 'irradiance_drift', irradiance + p['drift_amount'], irradiance) AS irradiance,
    if(fault_type = 'level_sensor', p['pressure_noise'], 0) AS max_display_error
FROM synthetic_fault_rows
