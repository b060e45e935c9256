-- uses: scheduled_departures, assign_stops_to_zones
SELECT
    CASE
        WHEN coalesce(departure_time, '') = '' THEN 'untimed'
        WHEN trip_id IN (SELECT trip_id FROM scheduled_departures) THEN
            CASE
                WHEN stop_id IN (SELECT stop_id FROM assign_stops_to_zones) THEN 'reported'
                WHEN stop_id IN (SELECT stop_id FROM clean_stops) THEN 'in_no_zone'
                ELSE 'no_boarding_stop'
            END
        WHEN trip_id IN (SELECT trip_id FROM trips JOIN service_frequency USING (service_id))
            THEN 'unknown_route'
        WHEN trip_id IN (SELECT trip_id FROM trips) THEN 'service_never_runs'
        ELSE 'unknown_trip'
    END AS fate,
    count(*) AS calls,
    count(DISTINCT stop_id) AS stops
FROM stop_times
GROUP BY fate
