-- All pairs of located rail stops up to 600 m apart.
SELECT a.stop_id, b.stop_id AS neighbour_id, b.feed, b.stop_name, b.x, b.y,
       sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2) AS distance_m
FROM rail_points a JOIN rail_points b ON b.x BETWEEN a.x - 601 AND a.x + 601
WHERE distance_m <= 600
