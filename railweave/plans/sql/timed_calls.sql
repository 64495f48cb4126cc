WITH runs AS (
    SELECT * FROM merged_trips
    QUALIFY row_number() OVER (PARTITION BY feed, trip_id ORDER BY route_id, service_id NULLS LAST) = 1
)
SELECT feed, trip_id, stop_sequence, stop_id AS station_id, route_id, service_id,
       coalesce(a.seconds, d.seconds) AS arrival_s, coalesce(d.seconds, a.seconds) AS departure_s
FROM station_stop_times
JOIN runs USING (feed, trip_id)
LEFT JOIN valid_times a ON a.text = arrival_time
LEFT JOIN valid_times d ON d.text = departure_time
WHERE stop_id IS NOT NULL AND stop_sequence IS NOT NULL AND arrival_s IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, trip_id, stop_sequence ORDER BY departure_s, arrival_s, stop_id) = 1
