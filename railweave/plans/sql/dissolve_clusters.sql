SELECT DISTINCT station_id, x, y FROM station_support
