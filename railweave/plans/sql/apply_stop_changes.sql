SELECT feed, stop_id, stop_name, stop_lat, stop_lon, change_id FROM stream_current_stops WHERE NOT deleted
UNION ALL
SELECT *, NULL FROM clean_stops ANTI JOIN usable_changes USING (feed, stop_id)
