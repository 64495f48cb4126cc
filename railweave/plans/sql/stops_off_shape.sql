WITH visited AS (
    SELECT DISTINCT feed, shape_id, stop_id FROM clean_trips JOIN clean_stop_times USING (feed, trip_id)
), measured AS (
    SELECT feed, shape_id, stop_id,
           if(dx = 0 AND dy = 0, 0, least(1, greatest(0, ((x - x0) * dx + (y - y0) * dy) / (dx * dx + dy * dy)))) AS t,
           sqrt((x - x0 - t * dx) ^ 2 + (y - y0 - t * dy) ^ 2) AS d
    FROM visited
    JOIN clean_stops USING (feed, stop_id)
    JOIN grid_places USING (stop_lat, stop_lon)
    JOIN shape_segments USING (feed, shape_id)
    WHERE dx IS NOT NULL
)
SELECT feed, shape_id, stop_id, min(d) AS distance_m FROM measured GROUP BY ALL HAVING distance_m > 100
