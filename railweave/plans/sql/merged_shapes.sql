SELECT * REPLACE (feed || shape_id AS shape_id) FROM clean_shapes
