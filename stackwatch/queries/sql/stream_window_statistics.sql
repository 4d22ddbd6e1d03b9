-- uses: sensor_readings
SELECT plant, el, sensor, make_timestamptz(epoch_us(event_time) // 4000000 * 4000000) AS window_start,
    count(*) AS n_readings, last(value ORDER BY event_time, received_at, message_id) AS last_value,
    max(value) AS peak_value
FROM (
    SELECT * FROM sensor_readings
    QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY received_at, message_id) = 1
)
GROUP BY ALL
