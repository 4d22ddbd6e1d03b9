-- uses: run_onsets
WITH judged AS (
    SELECT *, pred_proba > threshold_percent / 100 AS alarm,
        pred_proba IS NOT NULL AND time_to_failure > 0 AND time_to_failure <= 60 AS positive
    FROM (SELECT *, unnest(range(10, 100, 10))::INT AS threshold_percent FROM (SELECT DISTINCT * FROM model_scores))
), runs AS (
    SELECT model_name, run_id, threshold_percent, min(run_time) FILTER (alarm) AS alarm_time,
        count(*) FILTER (alarm AND positive) AS tp, count(*) FILTER (alarm) AS alarms,
        count(*) FILTER (positive) AS positives
    FROM judged GROUP BY ALL
)
SELECT model_name, threshold_percent, count(fault_onset_time) AS total_faults,
    count(*) FILTER (alarm_time < fault_onset_time) AS early_predictions,
    count(fault_onset_time) FILTER (alarm_time IS NULL) AS missed_predictions,
    coalesce(avg(fault_onset_time - alarm_time), 0) AS mean_edt,
    count(*) FILTER (fault_onset_time IS NULL) AS quiet_runs,
    count(alarm_time) FILTER (fault_onset_time IS NULL) AS false_alarm_runs,
    if(sum(tp) = 0, 0, 2 * sum(tp) / sum(alarms + positives)) AS f1
FROM runs JOIN run_onsets USING (model_name, run_id) GROUP BY model_name, threshold_percent
