-- uses: ingest_sensor_store
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY plant, el, sensor ORDER BY event_time DESC) AS age
    FROM ingest_sensor_store
)
SELECT plant, el, sensor, frame_size, count(*)::INT AS n_points, max(event_time) AS last_event_time,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value, max(value) AS max_value,
    CASE WHEN count(*) > 1 THEN regr_slope(value, -age) END AS slope
FROM (SELECT *, unnest([10, 30, 60]) AS frame_size FROM aged)
WHERE age <= frame_size GROUP BY plant, el, sensor, frame_size
