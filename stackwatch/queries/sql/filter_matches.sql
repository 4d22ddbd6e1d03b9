-- Every granted filter with each logged topic that it matches, compared level by level.
SELECT topic_filter, topic
FROM (
    SELECT DISTINCT topic_filter, string_split(topic_filter, '/') AS wanted,
        len(wanted) - (wanted[-1] = '#')::INT AS fixed
    FROM topic_grants
)
JOIN (SELECT DISTINCT topic, string_split(topic, '/') AS levels FROM broker_messages) ON len(levels) >= fixed
WHERE (wanted[-1] = '#' OR len(levels) = fixed)
    AND len([n FOR n IN range(1, fixed + 1) IF wanted[n] NOT IN ('+', levels[n])]) = 0
