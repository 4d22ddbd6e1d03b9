-- uses: timely_deliveries
SELECT DISTINCT topic, payload, event_time, sequence_id FROM timely_deliveries
