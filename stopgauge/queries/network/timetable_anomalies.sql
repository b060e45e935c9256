-- uses: trip_legs, placed_stops
WITH legs AS (
    SELECT trip_id, from_sequence AS number, arrival_seconds - departure_seconds AS duration,
    2 * 6371000 * asin(sqrt(
        sin((b.lat - a.lat) / 2) ^ 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2
    )) AS metres
    FROM trip_legs
    LEFT JOIN placed_stops AS a ON a.stop_id = from_stop_id
    LEFT JOIN placed_stops AS b ON b.stop_id = to_stop_id
)
SELECT
    trip_id,
    count(*) AS call_count,
    count(*) FILTER (duration < 0) AS backward_legs,
    count(*) FILTER (departure < arrival) AS negative_dwells,
    count(*) FILTER (duration >= 0 AND metres > 55 * (duration + 60)) AS fast_legs
FROM ordered_calls
LEFT JOIN legs USING (trip_id, number)
GROUP BY trip_id
HAVING backward_legs + negative_dwells + fast_legs > 0
