-- uses: ordered_calls
WITH timed AS (SELECT * FROM ordered_calls WHERE departure IS NOT NULL)
SELECT
    c.trip_id, c.number AS stop_sequence, c.stop_id,
    a.departure
        + floor((b.departure - a.departure) * (c.position - a.position) / (b.position - a.position))
        ::INTEGER AS estimated_seconds
FROM ordered_calls AS c
ASOF LEFT JOIN timed AS a ON a.trip_id = c.trip_id AND c.position > a.position
ASOF LEFT JOIN timed AS b ON b.trip_id = c.trip_id AND c.position < b.position
WHERE c.departure IS NULL
