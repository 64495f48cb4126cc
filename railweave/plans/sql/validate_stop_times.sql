WITH checked AS (
    SELECT c.*, a.seconds AS arrival, d.seconds AS departure,
           CASE WHEN trip_id IS NULL OR stop_id IS NULL OR stop_sequence IS NULL THEN 'missing_key'
                WHEN stop_sequence < 0 OR count(*) OVER (PARTITION BY feed, trip_id, stop_sequence) > 1
                    THEN 'bad_sequence'
                WHEN arrival_time IS DISTINCT FROM a.text OR departure_time IS DISTINCT FROM d.text THEN 'bad_time'
                WHEN departure < arrival THEN 'negative_dwell' END AS own_fault
    FROM clean_stop_times c
    LEFT JOIN valid_times a ON a.text = arrival_time
    LEFT JOIN valid_times d ON d.text = departure_time
)
SELECT feed, trip_id, arrival_time, departure_time, stop_id, stop_sequence,
       coalesce(own_fault, CASE WHEN arrival < lag(if(own_fault IS NULL, departure, NULL) IGNORE NULLS)
                                     OVER (PARTITION BY feed, trip_id ORDER BY stop_sequence)
                                THEN 'backwards' END) AS fault
FROM checked
QUALIFY fault IS NOT NULL
