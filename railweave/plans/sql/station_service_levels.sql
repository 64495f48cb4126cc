WITH served AS (
    SELECT *, nullif(departure_s - lag(departure_s) OVER station, 0) AS gap,
           count(*) OVER (station RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS in_hour
    FROM weekday_calls
    WINDOW station AS (PARTITION BY station_id ORDER BY departure_s)
)
SELECT station_id, count(feed) AS n_calls, count(DISTINCT (feed, trip_id)) FILTER (feed IS NOT NULL) AS n_trips,
       count(DISTINCT feed) AS n_feeds, min(departure_s) AS first_s, max(departure_s) AS last_s,
       max(gap) AS longest_gap_s, coalesce(max(in_hour), 0) AS peak_calls
FROM (SELECT DISTINCT station_id FROM station_crosswalk) LEFT JOIN served USING (station_id)
GROUP BY station_id
