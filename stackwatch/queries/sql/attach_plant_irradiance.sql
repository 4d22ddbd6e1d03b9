-- uses: ingest_sensor_store
SELECT c.el, c.event_time, c.plant, c.value AS stack_current, c.irradiance_sensor,
    sun.value AS irradiance, sun.event_time AS irradiance_time
FROM (SELECT * FROM ingest_sensor_store JOIN plant_units USING (plant, el) WHERE sensor = 'stack_current') c
ASOF LEFT JOIN (SELECT * FROM ingest_sensor_store WHERE el = 'PLANT') sun
    ON sun.plant = c.plant AND sun.sensor = c.irradiance_sensor AND sun.event_time <= c.event_time
