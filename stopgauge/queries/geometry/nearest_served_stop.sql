-- uses: clean_zones, project_stops, stop_totals
WITH nearest AS (
    SELECT centroid_x, centroid_y, stop_id, sqrt((x - centroid_x) ^ 2 + (y - centroid_y) ^ 2) AS distance_m
    FROM project_stops
    JOIN stop_totals USING (stop_id)
    JOIN clean_zones ON centroid_x IS NOT NULL
    WHERE departures_per_week > 0
        AND stop_latitude BETWEEN 50.7 AND 53.6 AND stop_longitude BETWEEN 3.3 AND 7.3
    QUALIFY row_number() OVER (PARTITION BY centroid_x, centroid_y ORDER BY distance_m, stop_id) = 1
)
SELECT buurtcode, aantal_inwoners, centroid_x, centroid_y, stop_id, distance_m
FROM clean_zones
LEFT JOIN nearest USING (centroid_x, centroid_y)
WHERE centroid_x IS NOT NULL
