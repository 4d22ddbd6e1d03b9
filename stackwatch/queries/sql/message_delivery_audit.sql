-- uses: plant_messages
WITH firsts AS (
    SELECT *, count(*) OVER (PARTITION BY topic, payload) AS deliveries FROM plant_messages WHERE problem IS NULL
    QUALIFY row_number() OVER (PARTITION BY topic, payload ORDER BY received_at, message_id) = 1
), compared AS (
    SELECT *, max(event_time) OVER (PARTITION BY topic ORDER BY received_at, message_id) AS newest,
        sequence_id - lag(sequence_id) OVER (PARTITION BY topic ORDER BY event_time, sequence_id) AS step
    FROM firsts
)
SELECT topic, sum(deliveries)::BIGINT AS n_messages, sum(deliveries - 1)::BIGINT AS redeliveries,
    count(*) FILTER (event_time < newest) AS out_of_order,
    max(epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS max_delay_seconds,
    coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS missing_sequences, count(*) FILTER (step < 0) AS restarts
FROM compared GROUP BY topic
