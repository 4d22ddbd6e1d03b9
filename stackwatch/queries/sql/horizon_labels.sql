SELECT DISTINCT electrolyser_id, run_time,
    if(time_to_failure > 0 AND time_to_failure <= 60, 1, 0) AS will_fail,
    if(time_to_failure > 0 AND time_to_failure <= 30, 1, 0) AS will_fail_30s,
    if(time_to_failure > 0 AND time_to_failure <= 60, 1, 0) AS will_fail_60s,
    if(time_to_failure > 0 AND time_to_failure <= 120, 1, 0) AS will_fail_120s,
    if(time_to_failure > 0 AND time_to_failure <= 300, 1, 0) AS will_fail_300s
FROM labelled_runs
