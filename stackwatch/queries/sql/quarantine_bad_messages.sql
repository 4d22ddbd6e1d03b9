-- uses: plant_messages
SELECT message_id, received_at, topic, payload, problem AS reason FROM plant_messages WHERE problem IS NOT NULL
