WITH outcomes AS (
    SELECT feed, route_id,
           ['kept', 'name_rule', 'extended_rail', 'other_mode', 'no_type'][min(
               CASE WHEN route_type = 2 AND (feed <> 'SKMW' OR starts_with(route_short_name, 'S')) THEN 1
                    WHEN route_type = 2 THEN 2
                    WHEN route_type BETWEEN 100 AND 199 THEN 3
                    WHEN route_type IS NOT NULL THEN 4
                    ELSE 5 END)] AS outcome
    FROM clean_routes
    WHERE route_id IS NOT NULL
    GROUP BY feed, route_id
)
SELECT feed, outcome, count(DISTINCT route_id) AS n_routes, count(DISTINCT trip_id) AS n_trips,
       count(DISTINCT line) AS n_stop_times
FROM outcomes
LEFT JOIN clean_trips USING (feed, route_id)
LEFT JOIN (SELECT feed, trip_id, row_number() OVER () AS line FROM clean_stop_times) USING (feed, trip_id)
GROUP BY ALL
