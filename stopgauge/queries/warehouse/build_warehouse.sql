-- uses: clean_trips, service_by_zone
SELECT *
FROM (
    SELECT 'stg_stops', 'view', count(*), NULL FROM clean_stops
    UNION ALL SELECT 'stg_stop_times', 'view', count(*), NULL FROM clean_stop_times
    UNION ALL SELECT 'stg_trips', 'view', count(*), NULL FROM clean_trips
    UNION ALL SELECT 'stg_routes', 'view', count(*), NULL FROM classify_routes
    UNION ALL SELECT 'stg_calendar', 'view', count(*), NULL FROM service_frequency
    UNION ALL SELECT 'stg_buurten', 'view', count(*), NULL FROM real_zones
    UNION ALL SELECT 'int_stop_buurt', 'table', count(*), NULL FROM assign_stops_to_zones
    UNION ALL SELECT 'fct_departures', 'table', count(*),
        sum(departures_per_week::DECIMAL(18, 2))::DOUBLE FROM departure_facts
    UNION ALL SELECT 'mart_service_level_by_stop', 'table', count(*),
        sum(departures_per_week::DECIMAL(18, 2))::DOUBLE FROM service_by_stop
    UNION ALL SELECT 'mart_service_level_by_buurt', 'table', count(*),
        sum(departures_per_week::DECIMAL(18, 2))::DOUBLE FROM service_by_zone
) AS built (relation, materialization, row_count, departures_per_week)
