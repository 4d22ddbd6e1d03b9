-- uses: load_failure_csv
SELECT * EXCLUDE (file_name, line_no), file_name AS source_file,
    CASE WHEN file_name IS NULL THEN 'kept'
         WHEN bool_or(file_name IS NULL) OVER (PARTITION BY run_id, run_time) THEN 'replaced'
         ELSE 'inserted' END AS row_origin
FROM (SELECT * FROM failure_runs UNION ALL BY NAME SELECT * FROM load_failure_csv)
QUALIFY row_number() OVER (PARTITION BY run_id, run_time ORDER BY file_name DESC NULLS LAST, line_no DESC) = 1
