SELECT horizon, count(*) FILTER (time_to_failure > 0 AND time_to_failure <= horizon) AS positives,
    count(*) - positives AS negatives, positives / count(*) AS positive_rate,
    positive_rate > 0.1 AND positive_rate < 0.9 AS is_balanced,
    positive_rate < 0.05 OR positive_rate > 0.95 AS severe_imbalance,
    negatives / nullif(positives, 0) AS boost_weight,
    count(*) / nullif(2 * positives, 0) AS positive_weight,
    count(*) / nullif(2 * negatives, 0) AS negative_weight
FROM (SELECT time_to_failure, unnest([30, 60, 120, 300]) AS horizon FROM (SELECT DISTINCT * FROM labelled_runs))
GROUP BY horizon
