WITH radii AS (
    SELECT unnest([50, 100, 130, 200, 300]) AS radius_m
), pairs AS (
    SELECT DISTINCT radius_m, stop_id, neighbour_id FROM radii JOIN point_pairs ON distance_m <= 2 * radius_m
), fused AS (
    SELECT radius_m, label, count(DISTINCT stop_id) AS n_stops, count(DISTINCT feed) AS n_feeds
    FROM (SELECT radius_m, stop_id, min(neighbour_id) AS label FROM pairs GROUP BY ALL)
    JOIN rail_points USING (stop_id)
    GROUP BY ALL
)
SELECT radius_m,
       (SELECT count(*) FROM pairs p WHERE p.radius_m = r.radius_m AND stop_id < neighbour_id) AS n_pairs,
       count(label) AS n_stations, count(*) FILTER (n_stops = 1) AS n_single,
       count(*) FILTER (n_feeds > 1) AS n_shared, coalesce(max(n_stops), 0) AS max_stops
FROM radii r LEFT JOIN fused USING (radius_m)
GROUP BY r.radius_m
