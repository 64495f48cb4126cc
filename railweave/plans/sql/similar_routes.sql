WITH served AS (
    SELECT feed, route_id, list(DISTINCT station_id) AS visited FROM timed_calls GROUP BY ALL
)
SELECT a.feed, a.route_id, b.feed AS other_feed, b.route_id AS other_route_id,
       len(list_intersect(a.visited, b.visited)) AS n_shared,
       n_shared / (len(a.visited) + len(b.visited) - n_shared) AS similarity
FROM served a JOIN served b ON a.feed < b.feed
WHERE similarity >= 0.8
