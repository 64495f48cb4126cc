SELECT * REPLACE (feed || trip_id AS trip_id, feed || stop_id AS stop_id) FROM rail_stop_times
