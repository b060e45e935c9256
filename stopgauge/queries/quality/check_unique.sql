-- uses: clean_trips, service_by_stop, assign_stops_to_zones
SELECT relation, unique_field, count(*) AS n_records
FROM (
    SELECT 'stg_stops', stop_id FROM clean_stops
    UNION ALL SELECT 'stg_trips', trip_id FROM clean_trips
    UNION ALL SELECT 'stg_calendar', service_id FROM service_frequency
    UNION ALL SELECT 'stg_buurten', buurtcode FROM real_zones
    UNION ALL SELECT 'int_stop_buurt', stop_id FROM assign_stops_to_zones
    UNION ALL SELECT 'mart_service_level_by_stop', stop_id FROM service_by_stop
) AS keys (relation, unique_field)
GROUP BY ALL
HAVING count(unique_field) > 1
