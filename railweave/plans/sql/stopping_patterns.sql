SELECT feed, route_id,
       row_number() OVER (PARTITION BY feed, route_id ORDER BY count(*) DESC, min(trip_id))::INTEGER AS pattern_rank,
       array_to_string(visited, '>') AS stations, len(visited) AS n_calls, count(*) AS n_trips,
       min(trip_id) AS first_trip_id
FROM (SELECT feed, route_id, trip_id, list(station_id ORDER BY stop_sequence) AS visited FROM timed_calls GROUP BY ALL)
GROUP BY feed, route_id, visited
