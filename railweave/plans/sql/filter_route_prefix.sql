SELECT * FROM rail_routes
