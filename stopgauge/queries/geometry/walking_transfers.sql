-- uses: placed_stops
SELECT
    a.stop_id AS stop_id_a,
    b.stop_id AS stop_id_b,
    2 * 6371000 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    )) AS distance_m
FROM placed_stops AS a
JOIN placed_stops AS b ON a.stop_id < b.stop_id
WHERE distance_m <= 150
