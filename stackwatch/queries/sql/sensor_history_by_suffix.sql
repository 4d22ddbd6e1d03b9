-- uses: sensor_readings
SELECT message_id, if(ends_with(topic, 'stack/current'), 'stack/current', 'tank/pressure') AS suffix, topic,
    row_number() OVER w AS history_no, event_time, value, max(value) OVER w AS peak_so_far,
    lead(message_id) OVER w IS NULL AS is_latest
FROM sensor_readings WHERE ends_with(topic, 'stack/current') OR ends_with(topic, 'tank/pressure')
WINDOW w AS (PARTITION BY topic ORDER BY received_at, message_id)
