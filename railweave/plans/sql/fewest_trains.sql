WITH RECURSIVE joined AS (
    SELECT DISTINCT from_station, to_station FROM rides
), reached(station_id, n_trains) USING KEY (station_id) AS (
    SELECT station_id, 0 FROM busiest_station
    UNION ALL
    SELECT DISTINCT to_station, n_trains + 1
    FROM reached JOIN joined ON from_station = station_id
    WHERE to_station NOT IN (SELECT station_id FROM recurring.reached)
)
SELECT * FROM (SELECT DISTINCT station_id FROM timed_calls) LEFT JOIN reached USING (station_id)
