WITH RECURSIVE neighbours AS (
    SELECT from_station AS a, to_station AS b FROM station_links
    UNION SELECT to_station, from_station FROM station_links
), reached(station_id, origin) AS (
    SELECT station_id, station_id FROM station_crosswalk
    UNION
    SELECT b, origin FROM reached JOIN neighbours ON a = station_id WHERE origin < b
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY island_id) AS n_stations
    FROM (SELECT station_id, min(origin) AS island_id FROM reached GROUP BY ALL)
)
SELECT *, rank() OVER (ORDER BY n_stations DESC, island_id) = 1 AS is_main FROM sized
