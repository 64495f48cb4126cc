SELECT feed, stop_id, titled AS stop_name FROM clean_stops LEFT JOIN titled_names USING (stop_name)
