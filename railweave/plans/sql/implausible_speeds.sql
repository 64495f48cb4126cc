SELECT feed, trip_id, stop_sequence, from_station, to_station, run_s, distance_m,
       3.6 * distance_m / greatest(run_s, 60) AS speed_kmh
FROM measured_hops
WHERE run_s >= 0 AND speed_kmh > 250
