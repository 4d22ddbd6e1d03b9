-- uses: run_trips, first_real_faults
SELECT run_id, coalesce(fault, 'none') AS fault_type, trip_time, trip_time IS NOT NULL AND fault IS NOT NULL AS is_kept
FROM run_trips LEFT JOIN first_real_faults USING (run_id)
