SELECT feed, nullif(trim(service_id, blanks), '') AS service_id, COLUMNS('day$'),
       nullif(trim(COLUMNS('_date$'), blanks), '')
FROM calendar JOIN white_space ON true
