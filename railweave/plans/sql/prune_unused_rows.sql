WITH listed AS (
    SELECT feed, 'calendar' AS table_name, service_id AS id FROM merged_calendar
    UNION ALL SELECT feed, 'calendar_dates', service_id FROM merged_calendar_dates
    UNION ALL SELECT feed, 'shapes', shape_id FROM merged_shapes
), used AS (
    SELECT DISTINCT feed, unnest(['calendar', 'calendar_dates', 'shapes']) AS table_name,
           unnest([service_id, service_id, shape_id]) AS id, true AS kept
    FROM merged_trips
)
SELECT feed, table_name, count(*) AS rows_in, count(kept) AS rows_kept,
       count(DISTINCT id) FILTER (kept IS NULL) AS ids_dropped
FROM listed LEFT JOIN used USING (feed, table_name, id)
GROUP BY ALL
