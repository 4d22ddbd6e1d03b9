-- uses: run_trips
SELECT run_id, run_time, trip_time,
    CASE WHEN trip_time IS NULL THEN 'inf'::DOUBLE WHEN run_time < trip_time THEN trip_time - run_time ELSE 0 END
        AS time_to_failure,
    if(run_time >= trip_time, 1, 0) AS is_tripped
FROM measured_states JOIN run_trips USING (run_id)
