WITH dropped AS (
    SELECT feed, stop_id, x, y
    FROM clean_stops JOIN grid_places USING (stop_lat, stop_lon) ANTI JOIN rail_stop_times USING (feed, stop_id)
    WHERE stop_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, stop_id ORDER BY stop_lat, stop_lon) = 1
), measured AS (
    SELECT feed, stop_id, station_id, sqrt((p.x - s.x) ^ 2 + (p.y - s.y) ^ 2) AS d,
           min(d) OVER (PARTITION BY feed, stop_id) AS best
    FROM dropped p LEFT JOIN station_footprints s ON true
)
SELECT feed, stop_id, min(station_id) FILTER (d <= best + 0.001) AS station_id,
       if(best < 0.001, 0, best) AS distance_m
FROM measured
GROUP BY feed, stop_id, best
