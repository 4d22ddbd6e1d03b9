-- uses: plant_messages
SELECT plant, el, event_time AS silent_from,
    lead(event_time) OVER (PARTITION BY plant, el ORDER BY event_time) AS silent_until,
    (epoch_us(silent_until) - epoch_us(event_time)) / 1e6 AS silent_seconds
FROM (SELECT DISTINCT plant, el, event_time FROM plant_messages WHERE problem IS NULL AND el <> 'PLANT')
QUALIFY epoch_us(coalesce(silent_until, max(event_time) OVER ())) - epoch_us(event_time) > 4000000
