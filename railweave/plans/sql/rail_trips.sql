SELECT * FROM clean_trips SEMI JOIN rail_routes USING (feed, route_id)
