-- uses: plant_messages
SELECT * FROM plant_messages WHERE problem IS NULL AND NOT is_status
