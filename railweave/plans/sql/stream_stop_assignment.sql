WITH nearby AS (
    SELECT change_id, feed, stop_id, station_id, sqrt((p.x - s.x) ^ 2 + (p.y - s.y) ^ 2) AS d,
           min(d) OVER (PARTITION BY change_id) AS best
    FROM usable_changes
    JOIN grid_places p USING (stop_lat, stop_lon)
    LEFT JOIN station_footprints s ON sqrt((p.x - s.x) ^ 2 + (p.y - s.y) ^ 2) <= 260
    WHERE change_type = 'upsert'
)
SELECT change_id, feed, stop_id, min(station_id) FILTER (d <= best + 0.001) AS station_id, count(d) AS n_nearby
FROM nearby
GROUP BY ALL
