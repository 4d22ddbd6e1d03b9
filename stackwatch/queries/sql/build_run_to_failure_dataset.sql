-- uses: run_trips, first_real_faults
SELECT s.* EXCLUDE (violation), false AS is_tripped, fault AS fault_type, severity AS fault_severity,
    trip_time - run_time AS time_to_failure
FROM measured_states s JOIN run_trips USING (run_id) JOIN first_real_faults USING (run_id)
WHERE run_time < trip_time
