WITH edits AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY feed ORDER BY changed_at) + INTERVAL 30 MINUTE AS opens
    FROM (SELECT DISTINCT change_id, feed, changed_at, received_at FROM stop_changes)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY feed ORDER BY changed_at) AS burst FROM edits
)
SELECT feed, min(changed_at) AS first_at, max(changed_at) AS last_at, count(*) AS n_changes,
       count(*) FILTER (received_at > changed_at + INTERVAL 1 HOUR) AS n_late
FROM numbered
GROUP BY feed, burst
