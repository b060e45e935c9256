-- uses: located_stops, area_vertices, usable_centres
-- The grid position of every point in degrees that some other statement needs.
WITH wanted AS (
    SELECT lon, lat FROM located_stops
    UNION SELECT lat, lon FROM located_stops
    UNION SELECT lon, lat FROM area_vertices
    UNION SELECT lon + unnest([-1, 1, 1, -1]) * 0.003, lat + unnest([-1, -1, 1, 1]) * 0.003
    FROM usable_centres
),
on_globe AS (SELECT * FROM wanted WHERE abs(lon) <= 180 AND abs(lat) <= 90)
SELECT
    given.*,
    155000 + diameter * cos(chi) * sin(l) / b AS x,
    463000 + diameter * (sin(chi) * cos(chi0) - cos(chi) * sin(chi0) * cos(l)) / b AS y
FROM (
    SELECT
        given,
        radians(lat) AS p,
        radians(lon) AS q,
        6378137 / sqrt(1 - 0.00669437999014132 * sin(p) ^ 2) AS nu,
        nu * cos(p) * cos(q) - 565.4171 AS x1,
        nu * cos(p) * sin(q) - 50.3319 AS y1,
        nu * (1 - 0.00669437999014132) * sin(p) - 465.5524 AS z1,
        x1 - 9.1019e-6 * y1 - 1.6677e-6 * z1 AS x2,
        y1 + 9.1019e-6 * x1 - 1.9342e-6 * z1 AS y2,
        z1 + 1.6677e-6 * x1 + 1.9342e-6 * y1 AS z2,
        sqrt(0.006674372231802145) AS e,
        sin(atan2(z2, (1 - e * e) * sqrt(x2 * x2 + y2 * y2))) AS s,
        sin(radians(52 + 9 / 60 + 22.178 / 3600)) AS s0,
        2 * 0.9999079 * (6377397.155 * sqrt(1 - e * e) / (1 - e * e * s0 * s0)) AS diameter,
        sqrt(1 + e * e * (1 - s0 * s0) ^ 2 / (1 - e * e)) AS n,
        ((1 + s) / (1 - s) * ((1 - e * s) / (1 + e * s)) ^ e) ^ n AS w,
        ((1 + s0) / (1 - s0) * ((1 - e * s0) / (1 + e * s0)) ^ e) ^ n AS w0,
        (n + s0) / (n - s0) / w0 AS c,
        asin((c * w - 1) / (c * w + 1)) AS chi,
        asin((c * w0 - 1) / (c * w0 + 1)) AS chi0,
        n * (atan2(y2, x2) - radians(5 + 23 / 60 + 15.5 / 3600)) AS l,
        1 + sin(chi) * sin(chi0) + cos(chi) * cos(chi0) * cos(l) AS b
    FROM on_globe AS given
)
