SELECT feed, nullif(trim(shape_id, blanks), '') AS shape_id, shape_pt_lat, shape_pt_lon, shape_pt_sequence
FROM shapes JOIN white_space ON true
