SELECT * REPLACE (feed || stop_id AS stop_id) FROM prune_stops
