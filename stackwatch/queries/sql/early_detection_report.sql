-- uses: lead_time_to_onset
SELECT model_name, count(run_id) AS total_faults, count(*) FILTER (status = 'early') AS early_predictions,
    count(*) FILTER (status = 'late') AS late_predictions, count(*) FILTER (status = 'missed') AS missed_predictions,
    if(total_faults = 0, 0, early_predictions / total_faults) AS early_prediction_rate,
    coalesce(avg(edt), 0) AS mean_edt, coalesce(median(edt), 0) AS median_edt, coalesce(stddev_pop(edt), 0) AS std_edt,
    coalesce(min(edt), 0) AS min_edt, coalesce(max(edt), 0) AS max_edt,
    mean_edt > 0 AS mean_edt_positive, early_prediction_rate > 0.7 AS early_rate_sufficient,
    mean_edt >= 0 AS no_negative_edt, mean_edt > 10 AS meaningful_warning,
    early_rate_sufficient AND meaningful_warning AS claim_validated
FROM (SELECT DISTINCT model_name FROM model_scores) LEFT JOIN lead_time_to_onset USING (model_name)
GROUP BY model_name
