-- uses: rolling_sensor_statistics, rolling_sensor_slopes, cell_balance_features
-- uses: temporal_and_domain_features, sensor_lag_features
SELECT *
FROM (SELECT DISTINCT * FROM labelled_runs)
JOIN rolling_sensor_statistics USING (electrolyser_id, run_time)
JOIN rolling_sensor_slopes USING (electrolyser_id, run_time)
JOIN cell_balance_features USING (electrolyser_id, run_time)
JOIN temporal_and_domain_features USING (electrolyser_id, run_time)
JOIN sensor_lag_features USING (electrolyser_id, run_time)
QUALIFY row_number() OVER (PARTITION BY electrolyser_id ORDER BY run_time) > 60
