WITH courses AS (
    SELECT feed, trip_id, count(*) AS n_calls, flatten(list([arrival_s, departure_s] ORDER BY call_number)) AS times
    FROM collapse_repeated_calls
    GROUP BY ALL
), checked AS (
    SELECT feed, trip_id, route_id, service_id, coalesce(n_calls, 0) AS n_calls,
           CASE WHEN coalesce(n_calls, 0) < 2 THEN 'too_short' WHEN times <> list_sort(times) THEN 'backwards'
                WHEN runs IS NULL THEN 'no_service' END AS fault
    FROM (SELECT DISTINCT feed, trip_id FROM merged_trips WHERE trip_id IS NOT NULL)
    LEFT JOIN courses USING (feed, trip_id)
    LEFT JOIN (SELECT DISTINCT feed, trip_id, route_id, service_id FROM timed_calls) USING (feed, trip_id)
    LEFT JOIN (SELECT DISTINCT feed, service_id, true AS runs FROM service_days) USING (feed, service_id)
), judged AS (
    SELECT *, coalesce(fault, if(feed > least(min(feed) OVER (PARTITION BY fault, trip_id),
                                              min(feed) OVER (PARTITION BY fault, route_id),
                                              min(feed) OVER (PARTITION BY fault, service_id)),
                                 'id_clash', 'kept')) AS outcome
    FROM checked
), lines AS (
    SELECT feed, trip_id, min(shape_id) AS line
    FROM merged_trips
    JOIN (SELECT feed, feed || shape_id AS shape_id FROM shape_lengths WHERE n_points > 1) USING (feed, shape_id)
    JOIN (SELECT shape_id FROM merged_shapes GROUP BY shape_id HAVING count(DISTINCT feed) = 1) USING (shape_id)
    GROUP BY ALL
)
SELECT feed, trip_id, outcome, n_calls, if(outcome = 'kept', line, NULL) AS shape_id
FROM judged LEFT JOIN lines USING (feed, trip_id)
