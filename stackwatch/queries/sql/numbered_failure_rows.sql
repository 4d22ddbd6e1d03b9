-- The distinct rows of the run-to-failure set with their place, split and label.
SELECT *, row_number() OVER (ORDER BY run_id, run_time) - 1 AS row_index,
    4 * count(*) OVER () // 5 AS train_rows,
    if(row_index < train_rows, 'train', 'test') AS split,
    if(time_to_failure > 0 AND time_to_failure <= 60, 1, 0) AS label
FROM (SELECT DISTINCT * FROM failure_runs)
