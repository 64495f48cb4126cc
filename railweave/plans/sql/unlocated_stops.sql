SELECT * FROM merged_stops ANTI JOIN grid_places USING (stop_lat, stop_lon)
