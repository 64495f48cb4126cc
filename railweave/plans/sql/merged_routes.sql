SELECT * REPLACE (feed || route_id AS route_id, feed AS agency_id) FROM rail_routes
