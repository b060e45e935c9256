-- uses: located_stops, grid_positions, zone_edges
-- Each stop position, and each with its axes swapped, with the shapes that strictly contain it.
WITH points AS (
    SELECT *
    FROM (SELECT lon, lat FROM located_stops UNION SELECT lat, lon FROM located_stops)
    JOIN grid_positions USING (lon, lat)
)
SELECT lon, lat, shape
FROM points
JOIN (
    SELECT x, y, shape
    FROM (
        SELECT
            x, y, shape,
            bool_and(odd = (ring_index = 0)) AND min(ring_index) = 0 AS in_part,
            bool_or(touches) AS touches
        FROM (
            SELECT
                x, y, shape, part_index, ring_index,
                count_if((y1 > y) != (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1 AS odd,
                bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                    AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches
            FROM points
            JOIN zone_edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
            GROUP BY ALL
        )
        GROUP BY x, y, shape, part_index
    )
    GROUP BY ALL
    HAVING bool_or(in_part) AND NOT bool_or(touches)
) USING (x, y)
