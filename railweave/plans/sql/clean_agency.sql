SELECT feed, nullif(trim(COLUMNS('^agency_'), blanks), '')
FROM agency JOIN white_space ON true
