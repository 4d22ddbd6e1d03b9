-- Every message with its topic's levels, and its payload as doc if that is a strict JSON object.
-- DuckDB's parser also takes NaN, infinities and trailing commas, so those are looked for outside strings.
SELECT *, string_split(topic, '/') AS levels,
    CASE WHEN regexp_matches(payload, '^[ \t\r\n]*\{') AND json_valid(payload)
        AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
    THEN payload END AS doc
FROM broker_messages
