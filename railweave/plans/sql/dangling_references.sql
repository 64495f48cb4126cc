SELECT feed, relation, missing_id, count(*) AS n_rows
FROM (
    SELECT feed, 'route_agency' AS relation, agency_id AS missing_id
    FROM clean_routes ANTI JOIN clean_agency USING (feed, agency_id)
    UNION ALL SELECT feed, 'trip_route', route_id FROM clean_trips ANTI JOIN clean_routes USING (feed, route_id)
    UNION ALL SELECT feed, 'trip_service', service_id FROM clean_trips
        ANTI JOIN clean_calendar USING (feed, service_id) ANTI JOIN clean_calendar_dates USING (feed, service_id)
    UNION ALL SELECT feed, 'trip_shape', shape_id FROM clean_trips ANTI JOIN clean_shapes USING (feed, shape_id)
    UNION ALL SELECT feed, 'call_trip', trip_id FROM clean_stop_times ANTI JOIN clean_trips USING (feed, trip_id)
    UNION ALL SELECT feed, 'call_stop', stop_id FROM clean_stop_times ANTI JOIN clean_stops USING (feed, stop_id)
)
WHERE missing_id IS NOT NULL
GROUP BY ALL
