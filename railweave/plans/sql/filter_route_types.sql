SELECT * FROM clean_routes WHERE route_type = 2
