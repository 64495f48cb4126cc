SELECT DISTINCT stop_id, floor((x + dx) / 1000)::BIGINT AS cell_x, floor((y + dy) / 1000)::BIGINT AS cell_y
FROM rail_points
JOIN (VALUES (-130.001), (130.001)) eastward(dx) ON true
JOIN (VALUES (-130.001), (130.001)) northward(dy) ON true
