SELECT * FROM clean_stop_times
