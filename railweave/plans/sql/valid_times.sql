-- Every valid time of day that the timetables use, with its seconds.
SELECT text, (split_part(text, ':', 1)::INTEGER * 60 + split_part(text, ':', 2)::INTEGER) * 60
             + split_part(text, ':', 3)::INTEGER AS seconds
FROM (SELECT DISTINCT unnest([arrival_time, departure_time]) AS text FROM clean_stop_times)
WHERE regexp_full_match(text, '[0-9]{1,2}:[0-5][0-9]:[0-5][0-9]')
