-- The feeds that declare agency_id for both agencies and routes.
SELECT feed
FROM header_names
WHERE column_name = 'agency_id' AND file_name IN ('agency.txt', 'routes.txt')
GROUP BY feed
HAVING count(DISTINCT file_name) = 2
