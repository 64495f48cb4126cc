SELECT * FROM clean_routes WHERE route_type = 2 AND (feed <> 'SKMW' OR starts_with(route_short_name, 'S'))
