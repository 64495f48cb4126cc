WITH columns AS (
    SELECT *, unnest(range(floor(x / 1000)::INTEGER - 4, floor(x / 1000)::INTEGER + 5))::INTEGER AS cell_x
    FROM station_footprints
), cells AS (
    SELECT *, unnest(range(floor(y / 1000)::INTEGER - 4, floor(y / 1000)::INTEGER + 5))::INTEGER AS cell_y
    FROM columns
), leaving AS (
    SELECT * FROM weekday_calls QUALIFY stop_sequence < max(stop_sequence) OVER (PARTITION BY feed, trip_id)
)
SELECT cell_x, cell_y, count(DISTINCT station_id) AS n_stations,
       count(DISTINCT (feed, trip_id)) FILTER (feed IS NOT NULL) AS n_trips, count(DISTINCT feed) AS n_feeds,
       min(departure_s) AS first_s, max(departure_s) AS last_s
FROM cells LEFT JOIN leaving USING (station_id)
WHERE (1000 * cell_x + 500 - x) ^ 2 + (1000 * cell_y + 500 - y) ^ 2 <= 3000 ^ 2
GROUP BY cell_x, cell_y
