-- The links in both directions, with their straight length in whole metres.
SELECT DISTINCT unnest([from_station, to_station]) AS a, unnest([to_station, from_station]) AS b,
       greatest(1, round(distance_m))::BIGINT AS length_m
FROM measured_hops
WHERE run_s >= 0
