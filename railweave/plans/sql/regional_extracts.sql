WITH homes AS (
    SELECT stop_id AS station_id, floor(round(stop_lat, 6))::INTEGER AS lat, floor(round(stop_lon, 6))::INTEGER AS lon
    FROM consolidate_stations
), visits AS (
    SELECT DISTINCT feed, trip_id, lat AS region_lat, lon AS region_lon FROM timed_calls JOIN homes USING (station_id)
)
SELECT region_lat, region_lon, count(DISTINCT feed) AS n_feeds, count(DISTINCT (feed, trip_id)) AS n_trips,
       count(*) AS n_calls, count(DISTINCT station_id) AS n_stations,
       count(DISTINCT station_id) FILTER (lat = region_lat AND lon = region_lon) AS n_inside
FROM visits JOIN timed_calls USING (feed, trip_id) JOIN homes USING (station_id)
GROUP BY ALL
