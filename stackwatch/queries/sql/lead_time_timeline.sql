-- uses: lead_time_to_onset
SELECT model_name, (row_number() OVER (model ORDER BY run_id))::INT AS slot, * EXCLUDE (model_name),
    coalesce(avg(edt) OVER model, 0) AS mean_edt, avg((status = 'early')::INT) OVER model AS early_prediction_rate
FROM lead_time_to_onset WINDOW model AS (PARTITION BY model_name) QUALIFY slot <= 10
