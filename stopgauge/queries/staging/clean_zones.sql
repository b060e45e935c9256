-- uses: real_zones, zone_edges
WITH rings AS (
    SELECT
        shape, ring_index, count(*) + 1 AS vertices, if(ring_index = 0, 1, -1) AS role,
        fsum((x1 + x2) * (y2 - y1)) / 2 AS area,
        fsum((x1 * x1 + x1 * x2 + x2 * x2) * (y2 - y1)) / 6 AS x_moment,
        fsum((y1 * y1 + y1 * y2 + y2 * y2) * (x1 - x2)) / 6 AS y_moment
    FROM zone_edges
    GROUP BY shape, part_index, ring_index
),
measures AS (
    SELECT
        shape,
        count_if(ring_index = 0)::INTEGER AS part_count,
        count_if(ring_index > 0)::INTEGER AS hole_count,
        sum(vertices)::INTEGER AS vertex_count,
        sum(role * abs(area)) AS area_m2,
        sum(role * sign(area) * x_moment) / nullif(area_m2, 0) AS centroid_x,
        sum(role * sign(area) * y_moment) / nullif(area_m2, 0) AS centroid_y
    FROM rings
    GROUP BY shape
    UNION ALL
    SELECT shape, 0, 0, 0, 0, NULL, NULL FROM zone_shapes WHERE wkt LIKE '%POLYGON EMPTY'
)
SELECT real_zones.* EXCLUDE (shape), 28992 AS srid, measures.* EXCLUDE (shape)
FROM real_zones
LEFT JOIN measures USING (shape)
