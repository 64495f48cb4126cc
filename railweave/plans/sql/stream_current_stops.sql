SELECT feed, stop_id, change_id, changed_at, change_type = 'delete' AS deleted,
       if(deleted, NULL, stop_name) AS stop_name, if(deleted, NULL, stop_lat) AS stop_lat,
       if(deleted, NULL, stop_lon) AS stop_lon
FROM usable_changes
QUALIFY row_number() OVER (PARTITION BY feed, stop_id ORDER BY changed_at DESC, change_id DESC) = 1
