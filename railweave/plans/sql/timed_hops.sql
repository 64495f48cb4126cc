-- Successive calls of a trip at different stations, negative run times included.
SELECT feed, trip_id, stop_sequence, route_id, service_id, departure_s, station_id AS from_station,
       lead(station_id) OVER trip AS to_station, lead(arrival_s) OVER trip - departure_s AS run_s
FROM timed_calls
WINDOW trip AS (PARTITION BY feed, trip_id ORDER BY stop_sequence)
QUALIFY to_station <> from_station
