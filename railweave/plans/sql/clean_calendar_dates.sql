SELECT feed, nullif(trim(COLUMNS('_id$|^date$'), blanks), ''), exception_type
FROM calendar_dates JOIN white_space ON true
