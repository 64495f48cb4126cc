WITH rail_days AS (
    SELECT feed, service_date,
           service_date - lag(service_date) OVER (PARTITION BY feed ORDER BY service_date) - 1 AS gap
    FROM (SELECT DISTINCT feed, service_date FROM service_days SEMI JOIN merged_trips USING (feed, service_id))
)
SELECT feed,
       CASE WHEN count(service_date) = 0 THEN 'no_service'
            WHEN max(service_date) < DATE '2025-03-12' THEN 'expired'
            WHEN min(service_date) > DATE '2025-03-12' THEN 'future' ELSE 'current' END AS status,
       count(service_date) AS n_days, min(service_date) AS first_day, max(service_date) AS last_day,
       if(n_days > 0, coalesce(max(gap), 0), NULL)::INTEGER AS longest_gap
FROM (SELECT DISTINCT feed FROM merged_trips) LEFT JOIN rail_days USING (feed)
GROUP BY feed
