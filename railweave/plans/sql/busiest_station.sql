SELECT station_id FROM timed_calls GROUP BY station_id ORDER BY count(*) DESC, station_id LIMIT 1
