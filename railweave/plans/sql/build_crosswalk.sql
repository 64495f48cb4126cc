SELECT stop_id, min(station_id) AS station_id FROM station_candidates GROUP BY stop_id
