-- uses: plant_messages
SELECT * FROM plant_messages WHERE problem IS NULL AND abs(epoch_us(received_at) - epoch_us(event_time)) <= 10000000
