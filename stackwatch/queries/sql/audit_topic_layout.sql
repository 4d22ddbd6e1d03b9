-- uses: sensor_readings
SELECT topic, el, sensor, plant, string_split(topic, '/')[3] AS device,
    TRY_CAST(regexp_extract(sensor, '^cell_([0-9]{1,9})_voltage$', 1) AS INT) AS cell_no,
    'electrolyser/' || plant || '/' || if(sensor IN ('irradiance_1', 'irradiance_2'), '', el || '/')
        || coalesce(topic_path, sensor) AS expected_topic,
    topic = expected_topic AS is_expected, n_messages
FROM (SELECT topic, el, sensor, plant, count(*) AS n_messages FROM sensor_readings GROUP BY ALL)
LEFT JOIN sensor_catalog USING (sensor)
