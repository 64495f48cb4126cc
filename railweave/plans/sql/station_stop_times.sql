SELECT feed, trip_id, arrival_time, departure_time, station_id AS stop_id, stop_sequence
FROM merged_stop_times LEFT JOIN station_crosswalk USING (stop_id)
