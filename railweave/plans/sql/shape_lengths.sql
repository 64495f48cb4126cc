SELECT feed, shape_id, count(*) AS n_points, coalesce(sum(sqrt(dx * dx + dy * dy)), 0) AS length_m,
       coalesce(max(sqrt(dx * dx + dy * dy)), 0) AS longest_m
FROM shape_segments
GROUP BY ALL
