-- uses: filter_matches
SELECT message_id, received_at, publisher, topic,
    CASE WHEN publisher IS NULL THEN 'anonymous'
         WHEN publisher IN (SELECT username FROM topic_grants) THEN 'topic_not_granted'
         ELSE 'unknown_publisher' END AS reason
FROM broker_messages ANTI JOIN (
    SELECT username AS publisher, topic FROM topic_grants JOIN filter_matches USING (topic_filter)
    WHERE permission = 'write'
) USING (publisher, topic)
