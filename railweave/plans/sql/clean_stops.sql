SELECT feed, nullif(trim(COLUMNS('_id$|_name$'), blanks), ''), stop_lat, stop_lon
FROM stops JOIN white_space ON true
