-- uses: align_sensor_readings, match_fault_signatures, fault_active_intervals
WITH faults AS (
    SELECT unnest([
        'membrane_pinhole', 'gas_crossover', 'cell_flooding', 'cell_dryout', 'pump_failure', 'dcdc_failure',
        'solar_transient', 'level_sensor', 'voltage_sensor_drift', 'temp_sensor_failure', 'loose_bolt',
        'o2_blockage', 'over_pressure'
    ]) AS fault
), judged AS (
    SELECT a.*, m.fault IS NOT NULL AS flagged, i.fault IS NOT NULL AS positive, i.start_at
    FROM (
        SELECT plant, el, event_time, unnest((SELECT list(fault) FROM faults)) AS fault
        FROM align_sensor_readings JOIN plant_units USING (plant, el)
    ) a
    LEFT JOIN match_fault_signatures m
        ON m.plant = a.plant AND m.el = a.el AND m.event_time = a.event_time AND m.fault = a.fault
    LEFT JOIN fault_active_intervals i ON i.el = a.el AND i.fault = a.fault
        AND i.start_at <= a.event_time AND a.event_time < coalesce(i.end_at, 'infinity')
), counts AS (
    SELECT fault, count(*) FILTER (flagged AND positive) AS tp, count(*) FILTER (flagged AND NOT positive) AS fp,
        count(*) FILTER (NOT flagged AND positive) AS fn, count(*) FILTER (NOT flagged AND NOT positive) AS tn
    FROM faults LEFT JOIN judged USING (fault) GROUP BY fault
), delays AS (
    SELECT fault, (epoch_us(min(event_time)) - epoch_us(start_at)) / 1e6 AS delay
    FROM judged WHERE flagged AND positive GROUP BY fault, el, start_at
)
SELECT *, if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
    if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1,
    (SELECT count(*) FROM fault_active_intervals i WHERE i.fault = c.fault) AS n_intervals,
    (SELECT count(*) FROM delays d WHERE d.fault = c.fault) AS detected_intervals,
    (SELECT avg(delay) FROM delays d WHERE d.fault = c.fault) AS mean_delay_seconds
FROM counts c
