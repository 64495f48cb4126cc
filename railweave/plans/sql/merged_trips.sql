SELECT feed, feed || route_id AS route_id, feed || service_id AS service_id, feed || trip_id AS trip_id,
       trip_headsign, CASE WHEN feed IN (SELECT feed FROM shapes) THEN feed || shape_id END AS shape_id
FROM rail_trips
