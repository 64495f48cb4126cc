SELECT * FROM clean_stop_times SEMI JOIN rail_trips USING (feed, trip_id)
