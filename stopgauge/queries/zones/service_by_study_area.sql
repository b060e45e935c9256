-- uses: area_rings, clean_stops, stop_totals
WITH points AS (SELECT DISTINCT stop_longitude AS x, stop_latitude AS y FROM clean_stops),
edges AS (
    SELECT area_id, part_index, ring_index, tail.x AS x1, tail.y AS y1, head.x AS x2, head.y AS y2
    FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head FROM area_rings)
),
inside AS (
    SELECT x, y, area_id
    FROM (
        SELECT
            x, y, area_id,
            bool_and(odd = (ring_index = 0)) AND min(ring_index) = 0 AS in_part,
            bool_or(touches) AS touches
        FROM (
            SELECT
                x, y, area_id, part_index, ring_index,
                count_if((y1 > y) != (y2 > y) AND x < x1 + (y - y1) / (y2 - y1) * (x2 - x1)) % 2 = 1 AS odd,
                bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                    AND x BETWEEN least(x1, x2) AND greatest(x1, x2)) AS touches
            FROM points
            JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
            GROUP BY ALL
        )
        GROUP BY x, y, area_id, part_index
    )
    GROUP BY ALL
    HAVING bool_or(in_part) AND NOT bool_or(touches)
),
held AS (
    SELECT DISTINCT area_id, stop_id
    FROM inside
    JOIN clean_stops ON stop_longitude = x AND stop_latitude = y
)
SELECT
    area_id, area_name, count(stop_id) AS stop_count,
    coalesce(sum(departures_per_week::DECIMAL(18, 2))::DOUBLE, 0) AS departures_per_week
FROM study_areas
LEFT JOIN held USING (area_id)
LEFT JOIN stop_totals USING (stop_id)
WHERE area_id IN (SELECT area_id FROM area_rings)
GROUP BY ALL
