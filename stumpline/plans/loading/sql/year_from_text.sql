SELECT record_id, date, substr(date, 7, 4) AS season FROM matches_raw
