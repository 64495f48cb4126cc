SELECT kind, feed || source_id AS merged_id, feed, source_id, count(*) OVER (PARTITION BY kind, merged_id) AS n_feeds
FROM (
    SELECT 'stop' AS kind, feed, stop_id AS source_id FROM clean_stops
    UNION SELECT 'route', feed, route_id FROM clean_routes
    UNION SELECT 'trip', feed, trip_id FROM clean_trips
    UNION SELECT 'service', feed, service_id FROM clean_calendar
    UNION SELECT 'service', feed, service_id FROM clean_calendar_dates
    UNION SELECT 'shape', feed, shape_id FROM clean_shapes
)
WHERE source_id IS NOT NULL
QUALIFY n_feeds > 1
