SELECT feed, trip_id, first(feed) OVER alike AS first_feed, first(trip_id) OVER alike AS first_trip_id,
       count(*) OVER alike AS n_trips, count(DISTINCT feed) OVER alike AS n_feeds
FROM (
    SELECT feed, trip_id, list((station_id, arrival_s, departure_s) ORDER BY stop_sequence) AS calls
    FROM timed_calls GROUP BY ALL HAVING count(*) > 1
)
WINDOW alike AS (PARTITION BY calls ORDER BY feed, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY n_feeds > 1
