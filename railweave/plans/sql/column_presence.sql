SELECT feed,
       count(*) FILTER (file_name = 'agency.txt' AND column_name = 'agency_id') > 0 AS in_agency,
       count(*) FILTER (file_name = 'routes.txt' AND column_name = 'agency_id') > 0 AS in_routes
FROM feed_files LEFT JOIN header_names USING (feed, file_name)
GROUP BY feed
