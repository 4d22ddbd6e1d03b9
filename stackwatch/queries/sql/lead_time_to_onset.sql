-- uses: run_onsets
SELECT model_name, run_id, fault_onset_time, min(run_time) FILTER (pred_proba > 0.5) AS prediction_time,
    fault_onset_time - prediction_time AS edt,
    CASE sign(edt) WHEN 1 THEN 'early' WHEN -1 THEN 'late' WHEN 0 THEN 'exact' ELSE 'missed' END AS status
FROM run_onsets JOIN model_scores USING (model_name, run_id)
WHERE fault_onset_time IS NOT NULL GROUP BY model_name, run_id, fault_onset_time
