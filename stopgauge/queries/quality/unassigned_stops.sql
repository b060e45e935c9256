-- uses: service_by_stop, shapes_around_stops, real_zones
WITH in_real_zone AS (SELECT lon, lat FROM shapes_around_stops SEMI JOIN real_zones USING (shape))
SELECT
    stop_id, stop_latitude, stop_longitude, departures_per_week,
    CASE
        WHEN stop_latitude + stop_longitude IS NULL THEN 'no_coordinates'
        WHEN EXISTS (FROM in_real_zone WHERE lon = stop_latitude AND lat = stop_longitude)
            THEN 'swapped_axes'
        WHEN stop_latitude NOT BETWEEN 50.7 AND 53.6 OR stop_longitude NOT BETWEEN 3.3 AND 7.3
            THEN 'out_of_range'
        WHEN EXISTS (FROM shapes_around_stops WHERE lon = stop_longitude AND lat = stop_latitude)
            THEN 'excluded_zone'
        ELSE 'outside'
    END AS reason
FROM service_by_stop
WHERE NOT EXISTS (FROM in_real_zone WHERE lon = stop_longitude AND lat = stop_latitude)
