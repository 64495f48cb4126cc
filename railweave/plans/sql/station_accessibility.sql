WITH RECURSIVE reached(origin, station_id, seconds) USING KEY (origin, station_id) AS (
    SELECT DISTINCT station_id, station_id, 0 FROM station_crosswalk
    UNION ALL
    SELECT r.origin, to_station, min(r.seconds + median_run_s)
    FROM reached r
    JOIN station_links ON from_station = r.station_id
    LEFT JOIN recurring.reached known ON known.origin = r.origin AND known.station_id = to_station
    WHERE r.seconds + median_run_s < coalesce(known.seconds, 1801)
    GROUP BY ALL
)
SELECT origin AS station_id, count(*) FILTER (seconds <= 900) - 1 AS n_within_15, count(*) - 1 AS n_within_30,
       sum(seconds)::BIGINT AS total_s
FROM reached
GROUP BY origin
