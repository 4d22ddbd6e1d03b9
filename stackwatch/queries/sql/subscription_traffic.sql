-- uses: filter_matches
SELECT username, topic_filter, count(message_id) AS n_messages, count(DISTINCT topic) AS n_topics,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes, max(received_at) AS last_received_at
FROM (SELECT DISTINCT username, topic_filter FROM topic_grants WHERE permission = 'read')
LEFT JOIN filter_matches USING (topic_filter) LEFT JOIN broker_messages USING (topic)
GROUP BY ALL
