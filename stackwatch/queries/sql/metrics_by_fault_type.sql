-- uses: scored_rows
SELECT model_name, fault_type, count(*) AS n_rows,
    coalesce(avg(positive::INT) FILTER (alarm), 0) AS "precision",
    coalesce(avg(alarm::INT) FILTER (positive), 0) AS recall,
    if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1
FROM scored_rows WHERE fault_type <> 'none' GROUP BY model_name, fault_type HAVING count(*) >= 10
