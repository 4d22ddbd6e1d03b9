-- The 14 sensors of each distinct labelled row, with the row's position in its run.
SELECT
    * EXCLUDE (h2_o2_ratio, efficiency, power, fault_type, fault_active, fault_severity, time_to_failure, is_tripped),
    row_number() OVER (PARTITION BY electrolyser_id ORDER BY run_time) AS place
FROM (SELECT DISTINCT * FROM labelled_runs)
