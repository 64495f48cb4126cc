SELECT h.*, sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
FROM timed_hops h
JOIN station_footprints a ON a.station_id = from_station
JOIN station_footprints b ON b.station_id = to_station
