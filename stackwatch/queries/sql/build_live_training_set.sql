-- uses: ingest_status_log, align_sensor_readings, fault_active_intervals
WITH statuses AS (
    SELECT *, coalesce(
        NOT lag(is_tripped) OVER in_order AND epoch_us(event_time) - epoch_us(lag(event_time) OVER in_order) <= 60000000,
        false
    ) AS goes_on
    FROM ingest_status_log JOIN plant_units USING (plant, el)
    WINDOW in_order AS (PARTITION BY el ORDER BY event_time)
), trips AS (
    SELECT plant, el, irradiance_sensor, event_time AS trip_at,
        max(epoch_us(event_time)) FILTER (NOT goes_on) OVER (PARTITION BY el ORDER BY event_time) AS start_us
    FROM statuses QUALIFY is_tripped AND goes_on
), runs AS (
    SELECT t.*, dense_rank() OVER (ORDER BY start_us, t.el) AS run_id,
        coalesce(fault, 'none') AS fault_type, coalesce(severity, 0) AS fault_severity
    FROM trips t
    LEFT JOIN fault_active_intervals i ON i.el = t.el AND start_at <= trip_at AND (end_at IS NULL OR trip_at < end_at)
    QUALIFY row_number() OVER (PARTITION BY t.el, trip_at ORDER BY start_at DESC, command_id DESC) = 1
), seconds AS (
    SELECT *, make_timestamptz(at_us) AS event_time
    FROM (SELECT *, unnest(range(start_us, epoch_us(trip_at), 1000000)) AS at_us FROM runs)
)
SELECT run_id, (at_us - start_us) / 1e6 AS run_time, s.plant, s.el, s.event_time, a.* EXCLUDE (plant, el, event_time),
    if(o2_flow_rate <= 0, 0, h2_flow_rate / o2_flow_rate) AS h2_o2_ratio, stack_voltage * stack_current AS power,
    if(power <= 0, 0, (h2_flow_rate / 60 * 0.08988 * 39.4) / power) AS efficiency, sun.value AS irradiance,
    false AS is_tripped, fault_type, fault_severity, (epoch_us(trip_at) - at_us) / 1e6 AS time_to_failure
FROM seconds s
ASOF LEFT JOIN align_sensor_readings a ON a.plant = s.plant AND a.el = s.el AND a.event_time <= s.event_time
ASOF LEFT JOIN (SELECT * FROM ingest_sensor_store WHERE el = 'PLANT') sun
    ON sun.plant = s.plant AND sun.sensor = s.irradiance_sensor AND sun.event_time <= s.event_time
