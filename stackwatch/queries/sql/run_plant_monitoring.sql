-- uses: ingest_sensor_store, ingest_status_log, live_unit_dashboard, stream_cell_health
-- uses: stream_dropouts, stream_active_faults
WITH traffic AS (
    SELECT plant, count(message_id) AS n_messages,
        count(*) FILTER (problem IS NULL AND NOT is_status) AS n_readings,
        count(*) FILTER (problem IS NULL AND is_status) AS n_status_messages,
        count(problem) AS n_quarantined, max(received_at) AS last_received_at
    FROM plant_messages FULL JOIN (SELECT DISTINCT plant FROM plant_units) USING (plant) GROUP BY ALL
), last_statuses AS (
    SELECT plant, el, arg_max(is_tripped, event_time) AS is_tripped FROM ingest_status_log GROUP BY plant, el
)
SELECT * EXCLUDE (last_received_at),
    (SELECT count(*) FROM ingest_sensor_store WHERE plant = t.plant) AS n_points,
    (SELECT count(*) FROM live_unit_dashboard WHERE plant = t.plant) AS n_units,
    (SELECT count(*) FROM live_unit_dashboard WHERE plant = t.plant AND is_running) AS running_units,
    (SELECT count(*) FROM live_unit_dashboard WHERE plant = t.plant AND is_fault) AS faulty_units,
    (SELECT count(*) FROM stream_cell_health WHERE plant = t.plant AND band = 'error') AS error_cells,
    (SELECT count(*) FROM last_statuses WHERE plant = t.plant AND is_tripped) AS tripped_units,
    (SELECT count(*) FROM stream_dropouts WHERE plant = t.plant AND silent_until IS NULL) AS silent_units,
    (SELECT count(*) FROM stream_active_faults WHERE plant = t.plant) AS active_faults,
    last_received_at
FROM traffic t
