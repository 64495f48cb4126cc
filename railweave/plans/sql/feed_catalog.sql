WITH declaring AS (
    SELECT feed, list(file_name) AS with_id FROM header_names WHERE column_name = 'agency_id' GROUP BY feed
)
SELECT feed,
       list_has_all(names, ['agency.txt', 'routes.txt', 'trips.txt', 'stop_times.txt', 'stops.txt']) AS complete,
       'calendar.txt' IN names AS has_calendar,
       'calendar_dates.txt' IN names AS has_calendar_dates,
       'shapes.txt' IN names AS has_shapes_file,
       feed IN (SELECT feed FROM shapes) AS has_shapes,
       CASE WHEN list_has_all(with_id, ['agency.txt', 'routes.txt']) THEN 'both'
            WHEN 'routes.txt' IN with_id THEN 'routes'
            WHEN 'agency.txt' IN with_id THEN 'agency'
            ELSE 'neither' END AS agency_id_in
FROM (SELECT feed, list(file_name) AS names FROM feed_files GROUP BY feed) LEFT JOIN declaring USING (feed)
