-- uses: stream_trip_latch
WITH alarms AS (
    SELECT run_id, min(run_time) AS alarm_time FROM stack_states
    WHERE stack_current > 2.0 OR stack_temperature > 60 OR tank_pressure > 25
        OR list_max(cell_voltages) - list_min(cell_voltages) > 0.5
    GROUP BY run_id
)
SELECT run_id, trip_time, first_reason AS trip_reason, alarm_time, trip_time - alarm_time AS edt,
    CASE sign(edt) WHEN 1 THEN 'early' WHEN -1 THEN 'late' WHEN 0 THEN 'exact' ELSE 'missed' END AS status
FROM stream_trip_latch LEFT JOIN alarms USING (run_id) WHERE trip_time IS NOT NULL
