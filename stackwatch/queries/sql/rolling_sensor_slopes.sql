-- uses: positioned_sensors
SELECT electrolyser_id, run_time,
    nullif(regr_slope(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)'), place) OVER last_10, 'nan')
        AS '\1_slope_10s',
    nullif(regr_slope(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)'), place) OVER last_30, 'nan')
        AS '\1_slope_30s',
    nullif(regr_slope(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)'), place) OVER last_60, 'nan')
        AS '\1_slope_60s'
FROM positioned_sensors
WINDOW last_10 AS (PARTITION BY electrolyser_id ORDER BY run_time ROWS 9 PRECEDING),
    last_30 AS (PARTITION BY electrolyser_id ORDER BY run_time ROWS 29 PRECEDING),
    last_60 AS (PARTITION BY electrolyser_id ORDER BY run_time ROWS 59 PRECEDING)
