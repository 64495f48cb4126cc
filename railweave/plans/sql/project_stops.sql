SELECT feed, stop_id, x, y, g.stop_lat AS back_lat, g.stop_lon AS back_lon
FROM clean_stops s LEFT JOIN grid_places g ON s.stop_lat = g.stop_lat AND s.stop_lon = g.stop_lon
