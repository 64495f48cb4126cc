SELECT station_id,
       row_number() OVER (PARTITION BY station_id ORDER BY clock_s, feed, trip_id, stop_sequence)::INTEGER
           AS board_position,
       clock_s::INTEGER AS clock_s, feed, trip_id, stop_sequence, service_date, destination_id
FROM (
    SELECT *, (service_date - DATE '2025-03-12') * 86400 + departure_s AS clock_s
    FROM (
        SELECT *, arg_max(station_id, stop_sequence) OVER trip AS destination_id
        FROM timed_calls
        WINDOW trip AS (PARTITION BY feed, trip_id)
        QUALIFY stop_sequence < max(stop_sequence) OVER trip
    )
    JOIN service_days USING (feed, service_id)
)
WHERE clock_s BETWEEN 0 AND 86399
