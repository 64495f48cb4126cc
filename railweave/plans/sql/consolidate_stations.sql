WITH scaled AS (
    SELECT station_id, (y + 5300000) / radius AS north, (x - 500000) / radius AS east,
           [n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360,
            n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440,
            17 * n ^ 3 / 480 - 37 * n ^ 4 / 840,
            4397 * n ^ 4 / 161280] AS beta,
           [2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3 + 116 * n ^ 4 / 45,
            7 * n ^ 2 / 3 - 8 * n ^ 3 / 5 - 227 * n ^ 4 / 45,
            56 * n ^ 3 / 15 - 136 * n ^ 4 / 35,
            4279 * n ^ 4 / 630] AS delta
    FROM station_footprints JOIN grid_constants ON true
), sphere AS (
    SELECT station_id, delta,
           north - list_sum([b * sin(2 * j * north) * cosh(2 * j * east) FOR b, j IN beta]) AS xi,
           east - list_sum([b * cos(2 * j * north) * sinh(2 * j * east) FOR b, j IN beta]) AS eta
    FROM scaled
)
SELECT station_id AS stop_id, stop_name,
       degrees(chi + list_sum([d * sin(2 * j * chi) FOR d, j IN delta])) AS stop_lat,
       19 + degrees(atan2(sinh(eta), cos(xi))) AS stop_lon
FROM (SELECT *, asin(sin(xi) / cosh(eta)) AS chi FROM sphere) JOIN station_names USING (station_id)
