-- The messages on plant topics with their typed fields, and the problem of those that cannot be used.
-- uses: json_messages
WITH fields AS (
    SELECT message_id, received_at, topic, payload, doc, levels[2] AS plant, levels[-1] = 'status' AS is_status,
        CASE WHEN json_type(doc, '$.el') = 'VARCHAR' THEN doc ->> '$.el' END AS el,
        CASE WHEN json_type(doc, '$.sensor') = 'VARCHAR' THEN doc ->> '$.sensor' END AS sensor,
        CASE WHEN json_type(doc, '$.unit') = 'VARCHAR' THEN doc ->> '$.unit' END AS unit,
        CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
        CASE WHEN json_type(doc, '$.reason') = 'VARCHAR' THEN doc ->> '$.reason' END AS reason,
        CASE WHEN json_type(doc, '$.cell') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> '$.cell' AS INT) END AS cell,
        CASE WHEN json_type(doc, '$.sequence_id') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> '$.sequence_id' AS BIGINT) END AS sequence_id,
        CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.timestamp' AS DOUBLE) END AS unix_time,
        CASE WHEN json_type(doc, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(doc ->> '$.value' AS DOUBLE) END AS value
    FROM json_messages WHERE levels[1] = 'electrolyser' AND len(levels) >= 3
)
SELECT *,
    CASE WHEN unix_time >= 0 AND unix_time < 4e9 THEN make_timestamptz((unix_time * 1e6)::BIGINT) END AS event_time,
    CASE WHEN coalesce(payload, '') = '' THEN 'empty'
         WHEN doc IS NULL THEN 'not_json_object'
         WHEN el IS NULL OR event_time IS NULL OR sequence_id IS NULL THEN 'bad_header'
         WHEN is_status AND status IS NULL THEN 'bad_body'
         WHEN NOT is_status AND (sensor IS NULL OR value IS NULL OR NOT isfinite(value)) THEN 'bad_body' END AS problem
FROM fields
