SELECT feed, shape_id, x AS x0, y AS y0, lead(x) OVER line - x AS dx, lead(y) OVER line - y AS dy
FROM (
    SELECT *
    FROM clean_shapes JOIN grid_places ON shape_pt_lat = stop_lat AND shape_pt_lon = stop_lon
    WHERE shape_id IS NOT NULL AND shape_pt_sequence IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, shape_id, shape_pt_sequence ORDER BY stop_lat, stop_lon) = 1
)
WINDOW line AS (PARTITION BY feed, shape_id ORDER BY shape_pt_sequence)
