-- uses: scheduled_departures
SELECT
    stop_id, service_id, route_category, days_per_week,
    count(*) AS departures_per_service_day,
    count(DISTINCT route_id) AS distinct_routes,
    sum(days_per_week::DECIMAL(18, 2))::DOUBLE AS departures_per_week
FROM scheduled_departures
GROUP BY ALL
