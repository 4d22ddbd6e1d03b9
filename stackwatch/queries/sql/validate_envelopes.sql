-- uses: json_messages
WITH fields AS (
    SELECT message_id, doc,
        CASE WHEN regexp_full_match(doc ->> '$.ts', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
            THEN TRY_CAST(doc ->> '$.ts' AS TIMESTAMPTZ) END AS ts,
        CASE WHEN json_type(doc, '$.site_id') = 'VARCHAR' THEN doc ->> '$.site_id' END AS site_id,
        CASE WHEN json_type(doc, '$.stack_id') = 'VARCHAR' THEN doc ->> '$.stack_id' END AS stack_id,
        CASE WHEN json_type(doc, '$.sensor_id') = 'VARCHAR' THEN doc ->> '$.sensor_id' END AS sensor_id,
        CASE WHEN json_type(doc, '$.metrics.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.metrics.value' AS DOUBLE) END AS value,
        CASE WHEN json_type(doc, '$.metrics.unit') = 'VARCHAR' THEN doc ->> '$.metrics.unit' END AS unit,
        CASE WHEN json_type(doc, '$.quality.qos') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.quality.qos' AS BIGINT) END AS qos,
        CASE WHEN json_type(doc, '$.quality.status') = 'VARCHAR' THEN doc ->> '$.quality.status' END AS status,
        CASE WHEN json_type(doc, '$.quality.seq') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.quality.seq' AS BIGINT) END AS seq
    FROM json_messages WHERE len(levels) = 3 AND levels[1] = 'sites' AND levels[3] = 'envelope'
), checked AS (
    SELECT *, if(doc IS NULL, 'payload', nullif(concat_ws(',',
        if(unit IS NULL, 'metrics.unit', NULL), if(value IS NULL, 'metrics.value', NULL),
        if(qos IS NULL, 'quality.qos', NULL), if(seq IS NULL, 'quality.seq', NULL),
        if(status IS NULL, 'quality.status', NULL), if(sensor_id IS NULL, 'sensor_id', NULL),
        if(site_id IS NULL, 'site_id', NULL), if(stack_id IS NULL, 'stack_id', NULL), if(ts IS NULL, 'ts', NULL)
    ), '')) AS problems
    FROM fields
)
SELECT c.message_id, c.problems IS NULL AS is_valid, c.problems, f.* EXCLUDE (message_id, doc)
FROM checked c LEFT JOIN fields f ON f.message_id = c.message_id AND c.problems IS NULL
