-- uses: ordered_calls
SELECT
    a.trip_id, a.number AS from_sequence, a.stop_id AS from_stop_id, b.stop_id AS to_stop_id,
    a.departure AS departure_seconds, b.arrival AS arrival_seconds
FROM ordered_calls AS a
JOIN ordered_calls AS b ON b.trip_id = a.trip_id AND b.position = a.position + 1
