WITH cells AS (
    SELECT DISTINCT electrolyser_id, run_time,
        [cell_1_voltage, cell_2_voltage, cell_3_voltage, cell_4_voltage, cell_5_voltage] AS v
    FROM labelled_runs
), moments AS (
    SELECT *, list_count(v) = 5 AND list_min(v) < list_max(v) AS has_shape,
        list_avg([(x - list_avg(v)) ** 2 FOR x IN v]) AS m2,
        list_avg([(x - list_avg(v)) ** 3 FOR x IN v]) AS m3,
        list_avg([(x - list_avg(v)) ** 4 FOR x IN v]) AS m4
    FROM cells
)
SELECT electrolyser_id, run_time,
    list_max(v) - list_min(v) AS cell_voltage_spread, list_stddev_samp(v) AS cell_voltage_std,
    CASE WHEN has_shape THEN m3 / m2 ** 1.5 END AS cell_voltage_skew,
    CASE WHEN has_shape THEN m4 / m2 ** 2 - 3 END AS cell_voltage_kurt,
    v[1] - list_avg(v) AS cell_1_deviation, v[2] - list_avg(v) AS cell_2_deviation,
    v[3] - list_avg(v) AS cell_3_deviation, v[4] - list_avg(v) AS cell_4_deviation,
    v[5] - list_avg(v) AS cell_5_deviation
FROM moments
