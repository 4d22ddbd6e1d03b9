-- uses: synthetic_fault_rows
WITH stamped AS (
    SELECT *, list_transform(
        [cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage],
        lambda v, n: CASE
            WHEN fault_type = 'membrane_pinhole' AND n = 1 THEN v + p['cell_voltage_increase']
            WHEN fault_type = 'membrane_pinhole' AND n = 2 THEN v + 0.8 * p['cell_voltage_increase']
            WHEN fault_type = 'cell_flooding' AND list_contains(affected_cells, n) THEN p['cell_voltage_drop']
            WHEN fault_type = 'voltage_sensor_drift' AND list_contains(affected_cells, n) THEN p['drift_value']
            WHEN fault_type = 'cell_dryout' AND v IS NOT NULL THEN greatest(v, p['cell_voltage_increase'])
            WHEN fault_type = 'dcdc_failure' AND p['current_multiplier'] < 0.1 THEN 1.23
            WHEN fault_type = 'loose_bolt' THEN 1.23 + 0.4 * stack_current * p['current_reduction']
            ELSE v END
    ) AS cells
    FROM synthetic_fault_rows
)
SELECT run_id, run_time, fault_type, cells[1] AS cell_1_voltage, cells[2] AS cell_2_voltage,
    cells[3] AS cell_3_voltage, cells[4] AS cell_4_voltage, cells[5] AS cell_5_voltage,
    CASE WHEN fault_type = 'dcdc_failure' THEN stack_current * p['current_multiplier']
         WHEN fault_type = 'loose_bolt' THEN stack_current * p['current_reduction']
         WHEN fault_type = 'solar_transient' AND fmod(run_time, 2) < 0.5 THEN p['current_spike']
         ELSE stack_current END AS stack_current,
    CASE WHEN fault_type = 'dcdc_failure' AND p['current_multiplier'] < 0.1 THEN 6.15
         WHEN fault_type = 'loose_bolt' THEN 5 * cells[1]
         ELSE stack_voltage END AS stack_voltage
FROM stamped
