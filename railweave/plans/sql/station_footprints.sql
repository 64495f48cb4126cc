-- Along each circle, count the other discs as it enters and leaves them. An arc in none is on the outline,
-- and adds the triangle from the origin to its chord plus the circular segment beyond the chord.
WITH discs AS (
    SELECT DISTINCT station_id, min(x) OVER station AS ox, min(y) OVER station AS oy,
           x - min(x) OVER station AS u, y - min(y) OVER station AS v
    FROM station_support
    WINDOW station AS (PARTITION BY station_id)
), crossings AS (
    SELECT a.*, atan2(b.v - a.v, b.u - a.u) AS bearing, acos(sqrt((a.u - b.u) ^ 2 + (a.v - b.v) ^ 2) / 260) AS half,
           fmod(bearing - half + 4 * pi(), 2 * pi()) AS enters, fmod(bearing + half + 4 * pi(), 2 * pi()) AS leaves
    FROM discs a JOIN discs b USING (station_id)
    WHERE (a.u <> b.u OR a.v <> b.v) AND sqrt((a.u - b.u) ^ 2 + (a.v - b.v) ^ 2) < 260
), cuts AS (
    SELECT station_id, ox, oy, u, v, unnest([0, enters, leaves]) AS t0,
           unnest([(enters > leaves)::INTEGER, 1, -1]) AS change
    FROM crossings
    UNION ALL SELECT *, 0, 0 FROM discs
), arcs AS (
    SELECT station_id, ox, oy, u, v, t0, lead(t0, 1, 2 * pi()) OVER circle AS t1
    FROM cuts
    GROUP BY station_id, ox, oy, u, v, t0
    WINDOW circle AS (PARTITION BY station_id, u, v ORDER BY t0)
    QUALIFY sum(sum(change)) OVER circle = 0
), outline AS (
    SELECT *, u + 130 * cos(t0) AS u0, v + 130 * sin(t0) AS v0, u + 130 * cos(t1) AS u1, v + 130 * sin(t1) AS v1,
           130 * (u0 * (sin(t1) - sin(t0)) - v0 * (cos(t1) - cos(t0))) / 2 AS triangle,
           130 ^ 2 / 2 * (t1 - t0 - sin(t1 - t0)) AS segment,
           2 * 130 ^ 3 / 3 * sin((t1 - t0) / 2) ^ 3 AS bulge
    FROM arcs
), measured AS (
    SELECT station_id, sum(triangle + segment) AS area_m2,
           ox + sum(triangle * (u0 + u1) / 3 + segment * u + bulge * cos((t0 + t1) / 2)) / area_m2 AS x,
           oy + sum(triangle * (v0 + v1) / 3 + segment * v + bulge * sin((t0 + t1) / 2)) / area_m2 AS y
    FROM outline
    GROUP BY station_id, ox, oy
)
SELECT *
FROM (SELECT station_id, count(*) AS n_stops FROM station_crosswalk GROUP BY ALL)
JOIN (
    SELECT station_id, count(DISTINCT stop_id) AS n_support, count(DISTINCT feed) AS n_feeds
    FROM station_support GROUP BY ALL
) USING (station_id)
JOIN measured USING (station_id)
