-- uses: align_sensor_readings, ingest_status_log
WITH violations AS (
    SELECT plant, el, event_time AS violation_at,
        CASE WHEN tank_pressure > 30 THEN 'over_pressure' WHEN water_flow < 0.5 THEN 'low_water'
             WHEN stack_voltage / 5 > 2.2 THEN 'over_voltage' END AS violation
    FROM align_sensor_readings WHERE violation IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY plant, el ORDER BY event_time) = 1
), reports AS (
    SELECT plant, el, event_time AS reported_at, reason AS reported_reason FROM ingest_status_log WHERE is_tripped
    QUALIFY row_number() OVER (PARTITION BY plant, el ORDER BY event_time) = 1
)
SELECT *, (epoch_us(reported_at) - epoch_us(violation_at)) / 1e6 AS delay_seconds,
    CASE WHEN delay_seconds IS NOT NULL THEN 'confirmed' WHEN violation_at IS NOT NULL THEN 'unreported'
         WHEN reported_at IS NOT NULL THEN 'unexplained' ELSE 'healthy' END AS outcome
FROM (SELECT plant, el FROM align_sensor_readings UNION SELECT plant, el FROM ingest_status_log)
LEFT JOIN violations USING (plant, el) LEFT JOIN reports USING (plant, el)
