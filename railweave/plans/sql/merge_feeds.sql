WITH rows_read AS (
    SELECT feed, 'agency' AS table_name FROM agency
    UNION ALL SELECT feed, 'routes' FROM routes
    UNION ALL SELECT feed, 'trips' FROM trips
    UNION ALL SELECT feed, 'stop_times' FROM stop_times
    UNION ALL SELECT feed, 'stops' FROM stops
    UNION ALL SELECT feed, 'calendar' FROM calendar
    UNION ALL SELECT feed, 'calendar_dates' FROM calendar_dates
    UNION ALL SELECT feed, 'shapes' FROM shapes
), rows_written AS (
    SELECT feed, 'agency' AS table_name FROM merged_agency
    UNION ALL SELECT feed, 'routes' FROM merged_routes
    UNION ALL SELECT feed, 'trips' FROM merged_trips
    UNION ALL SELECT feed, 'stop_times' FROM merged_stop_times
    UNION ALL SELECT feed, 'stops' FROM merged_stops
    UNION ALL SELECT feed, 'calendar' FROM merged_calendar
    UNION ALL SELECT feed, 'calendar_dates' FROM merged_calendar_dates
    UNION ALL SELECT feed, 'shapes' FROM merged_shapes
)
SELECT feed, table_name, coalesce(r.n, 0) AS rows_in, coalesce(w.n, 0) AS rows_out
FROM (SELECT DISTINCT feed FROM rows_read) JOIN table_layouts ON true
LEFT JOIN (SELECT feed, table_name, count(*) AS n FROM rows_read GROUP BY ALL) r USING (feed, table_name)
LEFT JOIN (SELECT feed, table_name, count(*) AS n FROM rows_written GROUP BY ALL) w USING (feed, table_name)
