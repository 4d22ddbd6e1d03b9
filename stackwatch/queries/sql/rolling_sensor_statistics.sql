-- uses: positioned_sensors
SELECT electrolyser_id, run_time,
    avg(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_10 AS '\1_mean_10s',
    stddev_samp(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_10 AS '\1_std_10s',
    min(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_10 AS '\1_min_10s',
    max(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_10 AS '\1_max_10s',
    avg(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_30 AS '\1_mean_30s',
    stddev_samp(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_30 AS '\1_std_30s',
    min(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_30 AS '\1_min_30s',
    max(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_30 AS '\1_max_30s',
    avg(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_60 AS '\1_mean_60s',
    stddev_samp(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_60 AS '\1_std_60s',
    min(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_60 AS '\1_min_60s',
    max(COLUMNS('^((?:cell|stack|h2|o2|water|tank|irradiance).*)')) OVER last_60 AS '\1_max_60s'
FROM positioned_sensors
WINDOW last_10 AS (PARTITION BY electrolyser_id ORDER BY run_time ROWS 9 PRECEDING),
    last_30 AS (PARTITION BY electrolyser_id ORDER BY run_time ROWS 29 PRECEDING),
    last_60 AS (PARTITION BY electrolyser_id ORDER BY run_time ROWS 59 PRECEDING)
