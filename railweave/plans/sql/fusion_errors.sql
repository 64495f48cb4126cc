WITH surveyed AS (
    SELECT feed, feed || nullif(trim(stop_id, blanks), '') AS merged_id, min(site_id) AS site
    FROM stop_survey JOIN white_space ON true
    GROUP BY ALL
    HAVING count(DISTINCT site_id) = 1
), placed AS (
    SELECT site, station_id, count(station_id) OVER (PARTITION BY station_id)
                             - count(station_id) OVER (PARTITION BY station_id, site) AS others,
           row_number() OVER (PARTITION BY station_id, site) = 1 AS first
    FROM (SELECT DISTINCT feed, stop_id AS merged_id FROM merged_stops)
    JOIN surveyed USING (feed, merged_id)
    LEFT JOIN station_crosswalk ON stop_id = merged_id
)
SELECT site AS site_id, count(*) AS n_stops, count(*) - count(station_id) AS n_unplaced,
       count(DISTINCT station_id) AS n_stations, (sum(others) FILTER (first))::BIGINT AS n_foreign,
       CASE WHEN n_stations = 0 THEN 'lost' WHEN n_foreign > 0 THEN 'mixed'
            WHEN n_stations > 1 THEN 'split' ELSE 'right' END AS finding
FROM placed
GROUP BY site
