WITH records AS (
    SELECT feed, 'agency' AS table_name, list_count([agency_id, agency_name, agency_url, agency_timezone]) AS n_filled
    FROM clean_agency
    UNION ALL SELECT feed, 'routes', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM clean_routes
    UNION ALL SELECT feed, 'trips', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM clean_trips
    UNION ALL SELECT feed, 'stop_times', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM clean_stop_times
    UNION ALL SELECT feed, 'stops', list_count([stop_id, stop_name])
                                    + len([c FOR c IN [stop_lat, stop_lon] IF NOT isnan(c)]) FROM clean_stops
    UNION ALL SELECT feed, 'calendar', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM clean_calendar
    UNION ALL SELECT feed, 'calendar_dates', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)])
        FROM clean_calendar_dates
    UNION ALL SELECT feed, 'shapes', list_count([shape_id, shape_pt_sequence::VARCHAR])
                                     + len([c FOR c IN [shape_pt_lat, shape_pt_lon] IF NOT isnan(c)]) FROM clean_shapes
)
SELECT feed, file_name, count(n_filled) AS n_rows,
       coalesce(sum(len(string_split(header, ',')) - n_filled), 0)::BIGINT AS n_blank
FROM (SELECT DISTINCT feed FROM records) JOIN table_layouts ON true LEFT JOIN records USING (feed, table_name)
GROUP BY ALL
