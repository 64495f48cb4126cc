SELECT table_name, feed, item_id, point_sequence,
       CASE WHEN lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon) THEN 'missing'
            WHEN lat = 0 AND lon = 0 THEN 'zero'
            WHEN NOT (lat BETWEEN 35 AND 70 AND lon BETWEEN 0 AND 40)
                THEN if(lon BETWEEN 35 AND 70 AND lat BETWEEN 0 AND 40, 'swapped', 'outside')
            WHEN lat = floor(lat) AND lon = floor(lon) THEN 'whole_degrees' END AS fault
FROM (
    SELECT 'stops' AS table_name, feed, stop_id AS item_id, NULL::INTEGER AS point_sequence,
           stop_lat AS lat, stop_lon AS lon
    FROM clean_stops
    UNION ALL SELECT 'shapes', feed, shape_id, shape_pt_sequence, shape_pt_lat, shape_pt_lon FROM clean_shapes
)
WHERE fault IS NOT NULL
