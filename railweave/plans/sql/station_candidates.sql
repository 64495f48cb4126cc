SELECT stop_id, c.station_id, c.station_id = w.station_id AS chosen,
       count(*) OVER (PARTITION BY stop_id) AS n_candidates
FROM (
    SELECT DISTINCT p.stop_id, station_id FROM point_pairs p JOIN station_support USING (x, y) WHERE distance_m <= 260
) c
JOIN station_crosswalk w USING (stop_id)
