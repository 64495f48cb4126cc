SELECT * FROM rail_stop_times
