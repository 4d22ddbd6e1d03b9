-- uses: plant_messages
SELECT plant, el, event_time, status, reason, status = 'TRIPPED' AS is_tripped, sequence_id, received_at
FROM plant_messages WHERE problem IS NULL AND is_status
QUALIFY row_number() OVER (PARTITION BY plant, el, event_time ORDER BY received_at DESC, message_id DESC) = 1
