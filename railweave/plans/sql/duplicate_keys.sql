SELECT feed, table_name, item_id, sub_key, count(*) AS n_rows, count(DISTINCT content) AS n_versions
FROM (
    SELECT feed, 'agency' AS table_name, agency_id AS item_id, '' AS sub_key, dense_rank() OVER (ORDER BY t) AS content
    FROM clean_agency t
    UNION ALL SELECT feed, 'routes', route_id, '', dense_rank() OVER (ORDER BY t) FROM clean_routes t
    UNION ALL SELECT feed, 'trips', trip_id, '', dense_rank() OVER (ORDER BY t) FROM clean_trips t
    UNION ALL SELECT feed, 'stop_times', trip_id, stop_sequence::VARCHAR, dense_rank() OVER (ORDER BY t)
        FROM clean_stop_times t
    UNION ALL SELECT feed, 'stops', stop_id, '', dense_rank() OVER (ORDER BY t) FROM clean_stops t
    UNION ALL SELECT feed, 'calendar', service_id, '', dense_rank() OVER (ORDER BY t) FROM clean_calendar t
    UNION ALL SELECT feed, 'calendar_dates', service_id, date, dense_rank() OVER (ORDER BY t)
        FROM clean_calendar_dates t
    UNION ALL SELECT feed, 'shapes', shape_id, shape_pt_sequence::VARCHAR, dense_rank() OVER (ORDER BY t)
        FROM clean_shapes t
)
WHERE item_id IS NOT NULL AND sub_key IS NOT NULL
GROUP BY ALL
HAVING n_rows > 1
