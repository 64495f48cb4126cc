SELECT DISTINCT feed, true AS has_shapes FROM shapes
