SELECT * FROM clean_stops SEMI JOIN rail_stop_times USING (feed, stop_id)
