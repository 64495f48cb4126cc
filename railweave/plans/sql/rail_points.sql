SELECT DISTINCT feed, stop_id, stop_name, x, y FROM merged_stops JOIN grid_places USING (stop_lat, stop_lon)
