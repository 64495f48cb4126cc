SELECT from_station, to_station, count(DISTINCT (feed, trip_id)) AS n_trips, count(DISTINCT feed) AS n_feeds,
       min(arrival_s - departure_s) AS fastest_s
FROM rides
WHERE from_station <> to_station AND arrival_s >= departure_s
GROUP BY ALL
