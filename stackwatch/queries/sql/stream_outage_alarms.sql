-- uses: plant_messages
WITH signs AS (
    SELECT unnest(['unit', 'plant', 'fleet']) AS scope,
        unnest([if(el <> 'PLANT', plant || '/' || el, NULL), plant, '*']) AS subject, received_at
    FROM plant_messages WHERE problem IS NULL
), instants AS (
    SELECT scope, subject, received_at, count(*) AS n_messages,
        epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY scope, subject ORDER BY received_at)) AS gap
    FROM signs WHERE subject IS NOT NULL GROUP BY scope, subject, received_at
), spells AS (
    SELECT *, count(*) FILTER (gap > 4000000) OVER (PARTITION BY scope, subject ORDER BY received_at) AS spell
    FROM instants
)
SELECT scope, subject, max(received_at) AS last_heard_at, max(received_at) + INTERVAL 4 SECONDS AS alarm_at,
    sum(n_messages)::BIGINT AS n_messages
FROM spells GROUP BY scope, subject, spell
