WITH placed AS (
    SELECT *, stop_sequence > min(stop_sequence) OVER trip AS arrives,
           stop_sequence < max(stop_sequence) OVER trip AS departs
    FROM weekday_calls
    WINDOW trip AS (PARTITION BY feed, trip_id)
), waits AS (
    SELECT station_id, a.feed AS from_feed, d.feed AS to_feed, a.trip_id, a.stop_sequence,
           min(d.departure_s - a.arrival_s) AS wait
    FROM placed a JOIN placed d USING (station_id)
    WHERE a.arrives AND d.departs AND a.feed <> d.feed AND d.departure_s - a.arrival_s BETWEEN 300 AND 1800
    GROUP BY ALL
)
SELECT station_id, from_feed, to_feed, count(*) AS n_arrivals, min(wait) AS min_wait_s, avg(wait) AS mean_wait_s
FROM waits
GROUP BY ALL
