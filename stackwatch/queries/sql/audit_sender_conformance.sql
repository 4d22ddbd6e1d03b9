-- uses: plant_messages
WITH payloads AS (
    SELECT plant, if(is_status, 'status', 'reading') AS schema_name, received_at,
        CASE WHEN regexp_matches(payload, '^[ \t\r\n]*[{\[]') AND json_valid(payload)
            AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[}\]]')
        THEN payload END::JSON AS content
    FROM plant_messages
), elements AS (
    SELECT plant, schema_name, received_at, NULL AS place, content AS element
    FROM payloads WHERE json_type(content) = 'OBJECT'
    UNION ALL
    SELECT plant, schema_name, received_at, unnest(range(json_array_length(content)::BIGINT)),
        unnest(json_extract(content, '$[*]'))
    FROM payloads WHERE json_type(content) = 'ARRAY'
), fields AS (
    SELECT *, json_type(element, '$.' || field) AS kind, element ->> ('$.' || field) AS text,
        if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(text AS DOUBLE), NULL) AS number
    FROM (
        SELECT *, unnest(
            ['el', 'timestamp', 'sequence_id'] || if(schema_name = 'status', ['status'], ['sensor', 'value', 'unit'])
        ) AS field
        FROM elements WHERE json_type(element) = 'OBJECT'
    )
), findings AS (
    SELECT plant, schema_name, received_at, concat_ws('.', place, field) AS path,
        CASE WHEN kind IS NULL THEN if(field = 'unit', NULL, 'required')
             WHEN field IN ('timestamp', 'value') THEN if(number IS NULL, 'type', NULL)
             WHEN field = 'sequence_id' THEN if(isfinite(number) AND number = floor(number), NULL, 'type')
             WHEN kind <> 'VARCHAR' THEN 'type'
             WHEN field = 'el' THEN if(regexp_full_match(text, 'EL[0-9]+|PLANT'), NULL, 'pattern')
             WHEN field = 'unit' THEN if(text IN ('V', 'A', 'C', 'bar', 'L/min', 'W/m2'), NULL, 'pattern')
             WHEN text = '' THEN 'minLength' END AS rule
    FROM fields
    UNION ALL
    SELECT plant, schema_name, received_at, place::VARCHAR, 'type'
    FROM elements WHERE json_type(element) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT plant, schema_name, received_at, 'payload', 'unreadable' FROM payloads WHERE content IS NULL
)
SELECT plant, schema_name, path, rule, count(*) AS n_messages, max(received_at) AS last_received_at
FROM findings WHERE rule IS NOT NULL GROUP BY ALL
