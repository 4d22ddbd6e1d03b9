SELECT DISTINCT *, coalesce(time_to_failure > 0 AND time_to_failure <= 60, false) AS positive, pred_proba > 0.5 AS alarm
FROM model_scores WHERE pred_proba IS NOT NULL
