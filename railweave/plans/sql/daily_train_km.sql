SELECT feed, service_date, count(*) AS n_trips, sum(length_m) / 1000 AS train_km
FROM (SELECT DISTINCT feed, trip_id, service_id FROM timed_calls)
JOIN trip_summaries USING (feed, trip_id)
JOIN service_days USING (feed, service_id)
GROUP BY ALL
