-- Every way to board a trip and leave it at a later call.
SELECT feed, trip_id, a.service_id, a.station_id AS from_station, b.station_id AS to_station,
       a.departure_s, b.arrival_s
FROM timed_calls a JOIN timed_calls b USING (feed, trip_id)
WHERE a.stop_sequence < b.stop_sequence
