SELECT DISTINCT station_id, neighbour_id AS stop_id, feed, stop_name, x, y
FROM point_pairs JOIN station_crosswalk USING (stop_id)
WHERE distance_m <= 260
