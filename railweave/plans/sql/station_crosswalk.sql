SELECT stop_id, 'n_' || min(neighbour_id) AS station_id FROM proximity_pairs GROUP BY stop_id
