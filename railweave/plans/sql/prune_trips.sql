SELECT * FROM default_shape_ids SEMI JOIN rail_routes USING (feed, route_id)
