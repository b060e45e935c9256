-- uses: service_by_zone
SELECT relation, column_name, row_id, value
FROM (
    SELECT 'stg_stops', 'stop_latitude', stop_id, stop_latitude, 50.7, 53.6
    FROM clean_stops
    UNION ALL
    SELECT 'stg_stops', 'stop_longitude', stop_id, stop_longitude, 3.3, 7.3
    FROM clean_stops
    UNION ALL
    SELECT 'stg_stop_times', 'departure_seconds', trip_id, departure_seconds, 0, 108000
    FROM clean_stop_times
    UNION ALL
    SELECT 'stg_calendar', 'days_per_week', service_id, days_per_week, 0, 7
    FROM service_frequency
    UNION ALL
    SELECT 'stg_buurten', 'aantal_inwoners', buurtcode, aantal_inwoners, 0, 100000
    FROM real_zones
    UNION ALL
    SELECT 'fct_departures', 'departures_per_week', stop_id, departures_per_week, 0, 100000
    FROM departure_facts
    UNION ALL
    SELECT 'mart_service_level_by_buurt', 'stops_in_buurt', buurtcode, stops_in_buurt, 0, 100000
    FROM service_by_zone
) AS checked (relation, column_name, row_id, value, low, high)
WHERE value NOT BETWEEN low AND high
