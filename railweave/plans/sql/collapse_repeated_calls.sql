WITH marked AS (
    SELECT *, station_id IS DISTINCT FROM lag(station_id) OVER trip AS starts_run
    FROM timed_calls
    WINDOW trip AS (PARTITION BY feed, trip_id ORDER BY stop_sequence)
), numbered AS (
    SELECT *, sum(starts_run::INTEGER) OVER (PARTITION BY feed, trip_id ORDER BY stop_sequence)::INTEGER AS call_number
    FROM marked
)
SELECT feed, trip_id, call_number, station_id, arg_min(arrival_s, stop_sequence) AS arrival_s,
       arg_max(departure_s, stop_sequence) AS departure_s, count(*) AS n_calls
FROM numbered
GROUP BY ALL
