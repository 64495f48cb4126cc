WITH RECURSIVE reached(stop_id, other_id) AS (
    SELECT stop_id, stop_id FROM station_crosswalk
    UNION
    SELECT r.stop_id, p.neighbour_id FROM reached r JOIN proximity_pairs p ON p.stop_id = r.other_id
)
SELECT stop_id, component_id, count(*) OVER component AS n_stops,
       count(DISTINCT station_id) OVER component AS n_stations
FROM (SELECT stop_id, min(other_id) AS component_id FROM reached GROUP BY ALL) JOIN station_crosswalk USING (stop_id)
WINDOW component AS (PARTITION BY component_id)
