-- uses: sensor_readings
SELECT plant, el, sensor, last(value ORDER BY received_at, message_id) AS value FROM sensor_readings GROUP BY ALL
