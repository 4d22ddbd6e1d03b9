SELECT count(*) AS n_rows, count(DISTINCT run_id) AS n_runs, count(DISTINCT fault_type) AS n_fault_types,
    avg(time_to_failure) AS mean_ttf, median(time_to_failure) AS median_ttf,
    min(time_to_failure) AS min_ttf, max(time_to_failure) AS max_ttf,
    count(*) FILTER (time_to_failure < 0) AS negative_ttf, count(*) FILTER (time_to_failure = 0) AS zero_ttf,
    negative_ttf = 0 AS no_future_leakage, negative_ttf = 0 AND zero_ttf = 0 AS is_valid
FROM (SELECT DISTINCT * FROM failure_runs)
