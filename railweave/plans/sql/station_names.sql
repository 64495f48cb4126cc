SELECT station_id, titled AS stop_name
FROM (SELECT station_id, min(stop_name) AS stop_name FROM station_support GROUP BY ALL)
LEFT JOIN titled_names USING (stop_name)
