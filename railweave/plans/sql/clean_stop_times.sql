SELECT feed, nullif(trim(COLUMNS('_id$|_time$'), blanks), ''), stop_sequence
FROM stop_times JOIN white_space ON true
