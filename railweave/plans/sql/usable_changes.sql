SELECT DISTINCT *
FROM (
    SELECT change_id, feed, nullif(trim(COLUMNS('^stop_id$|_type$|_name$'), blanks), ''),
           stop_lat, stop_lon, changed_at
    FROM stop_changes JOIN white_space ON true
)
WHERE stop_id IS NOT NULL AND change_type IN ('upsert', 'delete')
