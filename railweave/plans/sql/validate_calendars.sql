WITH checked AS (
    SELECT feed, 'calendar' AS table_name, service_id,
           CASE WHEN service_id IS NULL THEN 'missing_id'
                WHEN s.day IS NULL OR e.day IS NULL THEN 'bad_date'
                WHEN s.day > e.day THEN 'reversed'
                WHEN len([f FOR f IN [monday, tuesday, wednesday, thursday, friday, saturday, sunday]
                          IF f IN (0, 1)]) < 7 THEN 'bad_flag' END AS fault
    FROM clean_calendar LEFT JOIN valid_dates s ON s.text = start_date LEFT JOIN valid_dates e ON e.text = end_date
    UNION ALL
    SELECT feed, 'calendar_dates', service_id,
           CASE WHEN service_id IS NULL THEN 'missing_id'
                WHEN day IS NULL THEN 'bad_date'
                WHEN exception_type IS NULL OR exception_type NOT IN (1, 2) THEN 'bad_type'
                WHEN bool_or(exception_type = 1) OVER same_day AND bool_or(exception_type = 2) OVER same_day
                    THEN 'conflict' END
    FROM clean_calendar_dates LEFT JOIN valid_dates ON text = date
    WINDOW same_day AS (PARTITION BY feed, service_id, date)
)
SELECT feed, table_name, fault, count(*) AS n_rows, count(DISTINCT service_id) AS n_services
FROM checked
WHERE fault IS NOT NULL
GROUP BY ALL
