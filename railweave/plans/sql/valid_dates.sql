-- Every valid date that the calendars use, with its day.
SELECT text, try_strptime(text, '%Y%m%d')::DATE AS day
FROM (SELECT unnest([start_date, end_date]) AS text FROM clean_calendar UNION SELECT date FROM clean_calendar_dates)
WHERE regexp_full_match(text, '[0-9]{8}') AND text >= '0001' AND day IS NOT NULL
