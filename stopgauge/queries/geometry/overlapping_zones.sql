-- uses: real_zones, zone_edges
-- Between two heights at which an edge ends or two edges cross, the width that two shapes have in
-- common changes linearly. The width halfway therefore gives the common area of that slab.
WITH boxes AS (
    SELECT shape, min(x1) AS west, max(x1) AS east, min(y1) AS south, max(y1) AS north
    FROM zone_edges SEMI JOIN real_zones USING (shape)
    GROUP BY shape, part_index
),
pairs AS (
    SELECT DISTINCT [a.shape, b.shape] AS pair
    FROM boxes AS a
    JOIN boxes AS b ON a.shape <= b.shape
        AND a.west < b.east AND b.west < a.east AND a.south < b.north AND b.south < a.north
),
edges AS (
    SELECT
        pair, is_first, x1, y1, (x2 - x1) / (y2 - y1) AS slope,
        least(y1, y2) AS low, greatest(y1, y2) AS high
    FROM (SELECT pair, unnest(pair) AS shape, unnest([true, false]) AS is_first FROM pairs)
    JOIN zone_edges USING (shape)
    WHERE y1 != y2
),
heights AS (
    SELECT pair, unnest([low, high]) AS y FROM edges
    UNION
    SELECT pair, e.y1 + (f.x1 + f.slope * (e.y1 - f.y1) - e.x1) / nullif(e.slope - f.slope, 0) AS y
    FROM edges AS e
    JOIN edges AS f USING (pair)
    WHERE e.is_first AND NOT f.is_first AND y > greatest(e.low, f.low) AND y < least(e.high, f.high)
),
slabs AS (
    SELECT pair, lead(y) OVER (PARTITION BY pair ORDER BY y) - y AS height, y + height / 2 AS middle
    FROM heights
),
stretches AS (
    SELECT
        pair,
        height * (lead(x) OVER eastward - x) AS area,
        count_if(is_first) OVER eastward % 2 = 1 AND count_if(NOT is_first) OVER eastward % 2 = 1 AS in_both
    FROM (
        SELECT *, x1 + slope * (middle - y1) AS x
        FROM slabs
        JOIN edges USING (pair)
        WHERE middle >= low AND middle < high
    )
    WINDOW eastward AS (PARTITION BY pair, middle ORDER BY x ROWS UNBOUNDED PRECEDING)
),
common AS (SELECT pair, sum(area) AS area FROM stretches WHERE in_both GROUP BY pair)
SELECT
    least(a.buurtcode, b.buurtcode) AS buurtcode_a,
    greatest(a.buurtcode, b.buurtcode) AS buurtcode_b,
    max(area) AS overlap_m2
FROM common
JOIN real_zones AS a ON a.shape = pair[1]
JOIN real_zones AS b ON b.shape = pair[2]
WHERE a.buurtcode != b.buurtcode AND area > 1
GROUP BY ALL
