WITH cells AS (
    SELECT feed, 'agency' AS table_name, column_name, written
    FROM agency UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('^agency_')))
    UNION ALL SELECT feed, 'routes', column_name, written
    FROM routes UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('_id$|_name$')))
    UNION ALL SELECT feed, 'trips', column_name, written
    FROM trips UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('_id$|_headsign$')))
    UNION ALL SELECT feed, 'stop_times', column_name, written
    FROM stop_times UNPIVOT INCLUDE NULLS (written FOR column_name IN (COLUMNS('_id$|_time$')))
    UNION ALL SELECT feed, 'stops', column_name, written
    FROM stops UNPIVOT INCLUDE NULLS (written FOR column_name IN (stop_id, stop_name))
    UNION ALL SELECT feed, 'calendar', column_name, written
    FROM calendar UNPIVOT INCLUDE NULLS (written FOR column_name IN (service_id, start_date, end_date))
    UNION ALL SELECT feed, 'calendar_dates', column_name, written
    FROM calendar_dates UNPIVOT INCLUDE NULLS (written FOR column_name IN (service_id, date))
    UNION ALL SELECT feed, 'shapes', 'shape_id', shape_id FROM shapes
)
SELECT feed, table_name, column_name, count(*) AS n_rows, count(*) - count(text) AS n_missing,
       count(*) FILTER (text <> written) AS n_padded, count(DISTINCT text) AS n_distinct,
       max(length(text))::INTEGER AS max_length
FROM (SELECT cells.*, nullif(trim(written, blanks), '') AS text FROM cells JOIN white_space ON true)
GROUP BY ALL
