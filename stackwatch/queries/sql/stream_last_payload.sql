-- uses: plant_messages
SELECT topic, message_id, received_at, payload, count(*) OVER (PARTITION BY topic) AS n_messages
FROM plant_messages WHERE doc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic ORDER BY received_at DESC, message_id DESC) = 1
