-- uses: lead_time_to_onset
WITH quartiles AS (
    SELECT model_name, count(*) AS n_runs, quantile_cont(edt, 0.25) AS q1, median(edt) AS median_edt,
        quantile_cont(edt, 0.75) AS q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM lead_time_to_onset WHERE edt IS NOT NULL GROUP BY model_name
)
SELECT model_name, n_runs, q1, median_edt, q3,
    min(edt) FILTER (edt BETWEEN low AND high) AS whisker_low,
    max(edt) FILTER (edt BETWEEN low AND high) AS whisker_high,
    count(*) FILTER (edt < low) AS low_outliers, count(*) FILTER (edt > high) AS high_outliers
FROM quartiles JOIN lead_time_to_onset USING (model_name) GROUP BY ALL
