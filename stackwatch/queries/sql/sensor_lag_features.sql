-- uses: positioned_sensors
SELECT electrolyser_id, run_time,
    lag(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)'), 1) OVER run AS '\1_lag_1',
    lag(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)'), 5) OVER run AS '\1_lag_5',
    lag(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)'), 10) OVER run AS '\1_lag_10'
FROM positioned_sensors
WINDOW run AS (PARTITION BY electrolyser_id ORDER BY run_time)
