-- Every position in the covered area that occurs anywhere, with its x and y in EPSG:2180.
WITH places AS (
    SELECT stop_lat, stop_lon FROM stops
    UNION SELECT stop_lat, stop_lon FROM stop_changes
    UNION SELECT shape_pt_lat, shape_pt_lon FROM shapes
), conformal AS (
    SELECT stop_lat, stop_lon, radius,
           sinh(atanh(sin(radians(stop_lat))) - e * atanh(e * sin(radians(stop_lat)))) AS t,
           atan2(t, cos(radians(stop_lon - 19))) AS xi,
           atanh(sin(radians(stop_lon - 19)) / sqrt(1 + t * t)) AS eta,
           [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180,
            13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440,
            61 * n ^ 3 / 240 - 103 * n ^ 4 / 140,
            49561 * n ^ 4 / 161280] AS alpha
    FROM places JOIN grid_constants ON true
    -- Parquet statistics leave NaN out, so DuckDB may skip a range test that only NaN would fail.
    WHERE stop_lat BETWEEN 35 AND 70 AND stop_lon BETWEEN 0 AND 40
      AND concat(stop_lat, stop_lon) NOT LIKE '%nan%'
)
SELECT stop_lat, stop_lon,
       500000 + radius * (eta + list_sum([a * cos(2 * j * xi) * sinh(2 * j * eta) FOR a, j IN alpha])) AS x,
       -5300000 + radius * (xi + list_sum([a * sin(2 * j * xi) * cosh(2 * j * eta) FOR a, j IN alpha])) AS y
FROM conformal
