-- uses: stop_codes, project_stops, stop_totals
WITH gaps AS (
    SELECT
        buurtcode, stop_id, x2 - x1 AS run, y2 - y1 AS rise,
        least(greatest(((x - x1) * run + (y - y1) * rise) / nullif(run ^ 2 + rise ^ 2, 0), 0), 1) AS t,
        sqrt((x1 + t * run - x) ^ 2 + (y1 + t * rise - y) ^ 2) AS gap
    FROM real_zones
    JOIN zone_edges USING (shape)
    JOIN project_stops ON y BETWEEN least(y1, y2) - 400 AND greatest(y1, y2) + 400
),
reached AS (
    SELECT buurtcode, stop_id FROM gaps WHERE gap <= 400
    UNION SELECT buurtcode, stop_id FROM stop_codes
    UNION SELECT buurtcode, NULL FROM real_zones
)
SELECT
    buurtcode, count(stop_id) AS stops_in_reach,
    coalesce(sum(departures_per_week::DECIMAL(18, 2))::DOUBLE, 0) AS departures_per_week
FROM reached
LEFT JOIN stop_totals USING (stop_id)
WHERE buurtcode IS NOT NULL
GROUP BY buurtcode
