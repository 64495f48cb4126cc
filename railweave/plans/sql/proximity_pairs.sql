SELECT stop_id, neighbour_id, min(distance_m) AS distance_m FROM point_pairs WHERE distance_m <= 260 GROUP BY ALL
