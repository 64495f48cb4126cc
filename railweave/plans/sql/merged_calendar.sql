SELECT * REPLACE (feed || service_id AS service_id) FROM clean_calendar
