WITH counting AS (
    SELECT * FROM usable_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY feed, stop_id, changed_at)
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY feed, stop_id ORDER BY changed_at) AS valid_to FROM counting
)
SELECT change_id, feed, stop_id, row_number() OVER (PARTITION BY feed, stop_id ORDER BY changed_at)::INTEGER AS version,
       stop_name, stop_lat, stop_lon, changed_at AS valid_from, valid_to
FROM periods
WHERE change_type = 'upsert'
