SELECT feed, route_id, from_station AS station_id, to_station AS next_station_id, count(*) AS n_departures,
       min(headway) AS min_headway_s, quantile_disc(headway, 0.5) AS median_headway_s, max(headway) AS max_headway_s
FROM (
    SELECT *, departure_s - lag(departure_s) OVER direction AS headway
    FROM (
        SELECT DISTINCT feed, route_id, from_station, to_station, departure_s
        FROM timed_hops SEMI JOIN weekday_services USING (feed, service_id)
    )
    WINDOW direction AS (PARTITION BY feed, route_id, from_station, to_station ORDER BY departure_s)
)
GROUP BY ALL
HAVING n_departures > 1
