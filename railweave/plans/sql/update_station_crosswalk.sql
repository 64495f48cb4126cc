WITH edited AS (
    SELECT feed || stop_id AS id, x, y
    FROM apply_stop_changes JOIN grid_places USING (stop_lat, stop_lon) SEMI JOIN rail_stop_times USING (feed, stop_id)
), rebuilt AS (
    SELECT a.id AS stop_id, 'n_' || min(b.id) AS new_station_id
    FROM edited a JOIN edited b ON b.x BETWEEN a.x - 261 AND a.x + 261
    WHERE sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) <= 260
    GROUP BY ALL
)
SELECT stop_id, station_id AS old_station_id, new_station_id
FROM station_crosswalk FULL JOIN rebuilt USING (stop_id)
WHERE old_station_id IS DISTINCT FROM new_station_id
