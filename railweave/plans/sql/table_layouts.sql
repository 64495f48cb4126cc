-- The eight GTFS tables and the columns that a merged feed carries.
SELECT table_name, table_name || '.txt' AS file_name, header
FROM (VALUES
    ('agency', 'agency_id,agency_name,agency_url,agency_timezone'),
    ('routes', 'route_id,agency_id,route_short_name,route_long_name,route_type'),
    ('trips', 'route_id,service_id,trip_id,trip_headsign,shape_id'),
    ('stop_times', 'trip_id,arrival_time,departure_time,stop_id,stop_sequence'),
    ('stops', 'stop_id,stop_name,stop_lat,stop_lon'),
    ('calendar', 'service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date'),
    ('calendar_dates', 'service_id,date,exception_type'),
    ('shapes', 'shape_id,shape_pt_lat,shape_pt_lon,shape_pt_sequence')
) layouts(table_name, header)
