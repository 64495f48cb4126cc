SELECT feed, nullif(trim(COLUMNS('_id$|_headsign$'), blanks), '')
FROM trips JOIN white_space ON true
