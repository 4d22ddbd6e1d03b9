-- uses: json_messages
WITH envelopes AS (
    SELECT message_id, doc FROM json_messages WHERE len(levels) = 3 AND levels[1] = 'sites' AND levels[3] = 'envelope'
), paths AS (
    SELECT *, unnest([
        'ts', 'site_id', 'stack_id', 'sensor_id', 'metrics', 'metrics.value', 'metrics.unit',
        'quality', 'quality.status', 'quality.seq'
    ]) AS path
    FROM envelopes
), fields AS (
    SELECT message_id, path, json_type(doc, '$.' || path) AS kind, doc ->> ('$.' || path) AS content,
        if(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'), TRY_CAST(content AS DOUBLE), NULL) AS number
    FROM paths WHERE json_type(doc, regexp_replace('$.' || path, '\.\w+$', '')) = 'OBJECT'
), findings AS (
    SELECT message_id, path,
        CASE WHEN kind IS NULL THEN if(path IN ('site_id', 'quality'), NULL, 'required')
             WHEN path IN ('metrics', 'quality') THEN if(kind = 'OBJECT', NULL, 'type')
             WHEN path = 'metrics.value' THEN
                CASE WHEN number IS NULL THEN 'type' WHEN number < -45 THEN 'minimum' WHEN number > 314 THEN 'maximum' END
             WHEN path = 'quality.status' THEN if(content = 'OK', NULL, 'enum')
             WHEN path = 'quality.seq' THEN if(isfinite(number) AND number = floor(number), NULL, 'type')
             WHEN kind <> 'VARCHAR' THEN 'type' END AS rule
    FROM fields
    UNION ALL
    SELECT *, 'additionalProperties' FROM (SELECT DISTINCT message_id, unnest(json_keys(doc)) AS name FROM envelopes)
    WHERE name NOT IN ('ts', 'site_id', 'stack_id', 'sensor_id', 'metrics', 'quality')
    UNION ALL
    SELECT message_id, 'payload', 'not_json_object' FROM envelopes WHERE doc IS NULL
)
SELECT * FROM findings WHERE rule IS NOT NULL
