SELECT feed, trip_id, route_id, count(*) AS n_calls,
       arg_min(station_id, stop_sequence) AS origin_id, arg_max(station_id, stop_sequence) AS destination_id,
       arg_min(departure_s, stop_sequence) AS start_s, arg_max(arrival_s, stop_sequence) AS end_s,
       end_s - start_s AS duration_s, coalesce(sum(distance_m), 0) AS length_m,
       CASE WHEN duration_s > 0 THEN 3.6 * length_m / duration_s END AS speed_kmh
FROM timed_calls
LEFT JOIN (SELECT feed, trip_id, stop_sequence, distance_m FROM measured_hops) USING (feed, trip_id, stop_sequence)
GROUP BY feed, trip_id, route_id
