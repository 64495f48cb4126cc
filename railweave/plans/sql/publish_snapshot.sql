WITH records AS (
    SELECT 'agency' AS table_name, list_count([agency_id, agency_name, agency_url, agency_timezone]) AS n_filled
    FROM merged_agency
    UNION ALL SELECT 'routes', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM merged_routes
    UNION ALL SELECT 'trips', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM merged_trips
    UNION ALL SELECT 'stop_times', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM station_stop_times
    UNION ALL SELECT 'stops', list_count([UNPACK(COLUMNS(*)::VARCHAR)]) FROM consolidate_stations
    UNION ALL SELECT 'calendar', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM merged_calendar
    UNION ALL SELECT 'calendar_dates', list_count([UNPACK(COLUMNS(* EXCLUDE feed)::VARCHAR)]) FROM merged_calendar_dates
    UNION ALL SELECT 'shapes', list_count([shape_id, shape_pt_sequence::VARCHAR])
                               + len([c FOR c IN [shape_pt_lat, shape_pt_lon] IF NOT isnan(c)]) FROM merged_shapes
)
SELECT '20250401 06-30-00' AS run_label, file_name, header, count(n_filled) AS n_rows,
       coalesce(sum(len(string_split(header, ',')) - n_filled), 0)::BIGINT AS n_blank
FROM table_layouts LEFT JOIN records USING (table_name)
GROUP BY ALL
