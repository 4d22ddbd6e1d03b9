-- uses: run_outcomes
SELECT fault_type, count(*) AS total_runs, count(trip_time) AS tripped_runs,
    count(*) FILTER (is_kept) AS kept_runs, count(*) FILTER (NOT is_kept) AS discarded_runs,
    100 * kept_runs / nullif(total_runs, 0) AS kept_percent
FROM run_outcomes GROUP BY ROLLUP (fault_type)
