-- uses: plant_messages
SELECT DISTINCT topic, payload, event_time, sequence_id FROM plant_messages WHERE problem IS NULL
