-- The area from the rank sum of the positives.
-- uses: scored_rows
WITH ranked AS (
    SELECT model_name, time_to_failure, rank() OVER (PARTITION BY model_name ORDER BY pred_proba)
        + (count(*) OVER (PARTITION BY model_name, pred_proba) - 1) / 2 AS midrank
    FROM scored_rows
), labelled AS (
    SELECT *, coalesce(time_to_failure > 0 AND time_to_failure <= horizon, false) AS positive
    FROM (SELECT *, unnest([30, 60, 120, 300]) AS horizon FROM ranked)
)
SELECT model_name, horizon, count(*) FILTER (positive) AS positives, count(*) FILTER (NOT positive) AS negatives,
    (sum(midrank) FILTER (positive) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc,
    coalesce(auc > 0.95, false) AS suspicious_auc,
    positives / count(*) < 0.05 OR positives / count(*) > 0.95 AS severe_imbalance
FROM labelled GROUP BY model_name, horizon
