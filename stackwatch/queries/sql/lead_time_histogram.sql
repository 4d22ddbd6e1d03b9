-- uses: lead_time_to_onset
WITH bins AS (
    SELECT model_name, min(edt) - if(min(edt) = max(edt), 0.5, 0) AS lo,
        max(edt) + if(min(edt) = max(edt), 0.5, 0) AS hi, unnest(range(1, 21))::INT AS bin
    FROM lead_time_to_onset WHERE edt IS NOT NULL GROUP BY model_name
)
SELECT model_name, bin, lo + (bin - 1) * (hi - lo) / 20 AS bin_start, lo + bin * (hi - lo) / 20 AS bin_end,
    count(edt) FILTER (least(20, floor(20 * (edt - lo) / (hi - lo)) + 1) = bin) AS n_runs
FROM bins JOIN lead_time_to_onset USING (model_name) GROUP BY model_name, bin, lo, hi
