-- uses: clean_stops, clean_stop_times, clean_trips, classify_routes, service_frequency
SELECT relation, column_name, missing_value, count(*) AS child_rows
FROM (
    SELECT 'stg_stop_times', 'trip_id', trip_id
    FROM clean_stop_times ANTI JOIN clean_trips USING (trip_id)
    UNION ALL
    SELECT 'stg_trips', 'service_id', service_id
    FROM clean_trips ANTI JOIN service_frequency USING (service_id)
    UNION ALL
    SELECT 'stg_trips', 'route_id', route_id
    FROM clean_trips ANTI JOIN classify_routes USING (route_id)
    UNION ALL
    SELECT 'stg_stop_times', 'stop_id', stop_id
    FROM clean_stop_times ANTI JOIN clean_stops USING (stop_id)
) AS orphans (relation, column_name, missing_value)
WHERE missing_value IS NOT NULL
GROUP BY ALL
