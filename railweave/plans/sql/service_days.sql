SELECT feed, service_id, service_date
FROM (
    SELECT c.*, s.day + unnest(range(e.day - s.day + 1))::INTEGER AS service_date
    FROM merged_calendar c JOIN valid_dates s ON s.text = start_date JOIN valid_dates e ON e.text = end_date
)
WHERE service_id IS NOT NULL
  AND [monday, tuesday, wednesday, thursday, friday, saturday, sunday][isodow(service_date)] = 1
UNION
SELECT feed, service_id, day FROM merged_calendar_dates JOIN valid_dates ON text = date
WHERE service_id IS NOT NULL AND exception_type = 1
EXCEPT
SELECT feed, service_id, day FROM merged_calendar_dates JOIN valid_dates ON text = date WHERE exception_type = 2
