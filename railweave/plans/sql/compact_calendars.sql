WITH spans AS (
    SELECT feed, service_id, min(service_date) AS start_date, max(service_date) AS end_date
    FROM service_days GROUP BY ALL
), dates AS (
    SELECT *, start_date + unnest(range(end_date - start_date + 1))::INTEGER AS service_date FROM spans
), tallies AS (
    SELECT feed, service_id, start_date, end_date, isodow(service_date) AS weekday,
           count(runs) AS days_on, count(*) - count(runs) AS days_off
    FROM dates LEFT JOIN (SELECT *, true AS runs FROM service_days) USING (feed, service_id, service_date)
    GROUP BY ALL
)
SELECT feed, service_id, start_date, end_date,
       printf('%07d', sum(if(days_on > days_off, 10 ^ (7 - weekday), 0))::INTEGER) AS weekdays,
       sum(if(days_on > days_off, 0, days_on))::BIGINT AS n_added,
       sum(if(days_on > days_off, days_off, 0))::BIGINT AS n_removed
FROM tallies
GROUP BY ALL
