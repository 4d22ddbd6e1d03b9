-- uses: scored_rows
SELECT DISTINCT model_name, pred_proba AS threshold,
    count(*) FILTER (positive) OVER above AS tp, count(*) FILTER (NOT positive) OVER above AS fp,
    tp / nullif(count(*) FILTER (positive) OVER model, 0) AS tpr,
    fp / nullif(count(*) FILTER (NOT positive) OVER model, 0) AS fpr
FROM scored_rows
WINDOW model AS (PARTITION BY model_name), above AS (PARTITION BY model_name ORDER BY pred_proba DESC)
