-- uses: scored_rows
SELECT *, row_number() OVER (ORDER BY f1 DESC, model_name) = 1 AS is_best
FROM (
    SELECT model_name, count(*) AS n_rows,
        count(*) FILTER (alarm AND positive) AS tp, count(*) FILTER (alarm AND NOT positive) AS fp,
        count(*) FILTER (NOT alarm AND positive) AS fn, count(*) FILTER (NOT alarm AND NOT positive) AS tn,
        if(tp = 0, 0, tp / (tp + fp)) AS "precision", if(tp = 0, 0, tp / (tp + fn)) AS recall,
        if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
    FROM scored_rows GROUP BY model_name
)
