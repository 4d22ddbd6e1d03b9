-- uses: sensor_readings
SELECT plant, el, sensor, event_time, make_timestamp(epoch_us(event_time))::DATE AS event_date, cell,
    if(unit = 'LPM', 'L/min', unit) AS unit, value, sequence_id, received_at
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY plant, el, sensor, event_time ORDER BY received_at DESC, message_id DESC) = 1
