-- uses: measurement_values
SELECT feature, count(value) AS n_pairs,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT label) FILTER (value IS NOT NULL) > 1
         THEN corr(value, label) END AS correlation,
    coalesce(abs(correlation) > 0.99, false) AS leaks
FROM measurement_values GROUP BY feature
