SELECT station_id, folded_name, count(DISTINCT stop_id) AS n_stops, min(stop_name) AS example
FROM (
    SELECT *, regexp_replace(strip_accents(replace(lower(stop_name), 'ł', 'l')), '[^a-z0-9]', '', 'g') AS folded_name
    FROM rail_points JOIN station_crosswalk USING (stop_id)
)
WHERE folded_name <> ''
GROUP BY station_id, folded_name
QUALIFY count(*) OVER (PARTITION BY station_id) > 1
