-- uses: sensor_readings
SELECT plant, el, sensor, event_time, value, sequence_id, received_at, message_id FROM sensor_readings
QUALIFY row_number()
    OVER (PARTITION BY plant, el, sensor ORDER BY event_time DESC, received_at DESC, message_id DESC) = 1
