-- GRS80's third flattening and eccentricity, and its rectifying radius at the scale of EPSG:2180.
SELECT 1 / (2 * 298.257222101::DOUBLE - 1) AS n,
       2 * sqrt(n) / (1 + n) AS e,
       0.9993::DOUBLE * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius
