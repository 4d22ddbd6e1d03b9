SELECT dataset, fault_type, count(*) AS n_rows, count(DISTINCT run) AS n_runs,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY dataset) AS row_percent
FROM (
    SELECT 'labelled_runs' AS dataset, electrolyser_id AS run, run_time, fault_type FROM labelled_runs
    UNION SELECT 'failure_runs', run_id::VARCHAR, run_time, fault_type FROM failure_runs
)
GROUP BY dataset, fault_type
