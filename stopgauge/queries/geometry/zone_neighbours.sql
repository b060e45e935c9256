-- uses: real_zones, zone_edges
WITH segments AS (
    SELECT DISTINCT buurtcode, least([x1, y1], [x2, y2]) AS low, greatest([x1, y1], [x2, y2]) AS high
    FROM real_zones
    JOIN zone_edges USING (shape)
    WHERE x1 != x2 OR y1 != y2
)
SELECT
    a.buurtcode AS buurtcode_a, b.buurtcode AS buurtcode_b,
    count(*) AS shared_segments, sum(list_distance(low, high)) AS border_m
FROM segments AS a
JOIN segments AS b USING (low, high)
WHERE a.buurtcode < b.buurtcode
GROUP BY ALL
