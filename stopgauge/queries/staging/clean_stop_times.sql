-- uses: typed_calls
SELECT
    trip_id, stop_id, number AS stop_sequence, departure_time AS departure_time_raw,
    departure AS departure_seconds
FROM typed_calls
WHERE departure_time != ''
