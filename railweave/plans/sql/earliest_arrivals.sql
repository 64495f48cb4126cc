WITH RECURSIVE offered AS (
    SELECT * FROM rides SEMI JOIN weekday_services USING (feed, service_id) WHERE arrival_s >= departure_s
), reached(station_id, arrival_s, n_trains) USING KEY (station_id) AS (
    SELECT station_id, 21600, 0 FROM busiest_station
    UNION ALL
    SELECT to_station, min(o.arrival_s), min(r.n_trains) + 1
    FROM reached r
    JOIN offered o ON from_station = r.station_id AND departure_s >= r.arrival_s + if(r.n_trains = 0, 0, 300)
    LEFT JOIN recurring.reached known ON known.station_id = to_station
    WHERE known.arrival_s IS NULL OR o.arrival_s < known.arrival_s
    GROUP BY to_station
)
SELECT * FROM reached
