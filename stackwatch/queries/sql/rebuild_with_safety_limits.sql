-- uses: run_trips, first_real_faults
WITH judged AS (
    SELECT run_id, run_time,
        CASE WHEN tank_pressure > 28 THEN 'over_pressure'
             WHEN water_flow < 0.4 THEN 'low_water'
             WHEN stack_voltage / 5 > 2.15 THEN 'over_voltage' END AS broken,
        min(if(broken IS NULL, NULL, run_time)) OVER (PARTITION BY run_id) AS trip_time
    FROM measured_states
), runs AS (
    SELECT run_id, trip_time,
        first(broken ORDER BY run_time) FILTER (broken IS NOT NULL) AS first_reason,
        last(broken ORDER BY run_time) FILTER (broken IS NOT NULL) AS reason,
        count(*) FILTER (run_time >= trip_time) AS tripped_rows,
        count(*) FILTER (run_time < trip_time AND run_id IN (SELECT run_id FROM first_real_faults)) AS training_rows
    FROM judged GROUP BY run_id, trip_time
)
SELECT r.*, s.trip_time AS standard_trip_time,
    CASE WHEN r.trip_time IS NULL THEN if(s.trip_time IS NULL, 'never', 'gone')
         WHEN s.trip_time IS NULL THEN 'new'
         ELSE ['earlier', 'same', 'later'][2 + sign(r.trip_time - s.trip_time)] END AS trip_change
FROM runs r JOIN run_trips s USING (run_id)
