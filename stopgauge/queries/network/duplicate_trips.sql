-- uses: ordered_calls
SELECT
    trip_id, route_id, service_id,
    min(trip_id) OVER (PARTITION BY route_id, service_id, calls) AS kept_trip_id,
    len(calls) AS call_count
FROM (SELECT DISTINCT trip_id, route_id, service_id FROM trips)
JOIN (
    SELECT trip_id, list((stop_id, departure) ORDER BY position) AS calls
    FROM ordered_calls
    GROUP BY trip_id
    HAVING count(departure) > 0
) USING (trip_id)
WHERE route_id IS NOT NULL AND service_id IS NOT NULL
QUALIFY trip_id != kept_trip_id
