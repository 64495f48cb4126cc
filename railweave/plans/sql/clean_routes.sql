SELECT feed, nullif(trim(COLUMNS('_id$|_name$'), blanks), ''), route_type
FROM routes JOIN white_space ON true
