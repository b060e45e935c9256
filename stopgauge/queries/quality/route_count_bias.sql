-- uses: departure_facts
SELECT *, distinct_routes - routes_serving_stop AS missed_routes
FROM (SELECT stop_id, max(distinct_routes) AS routes_serving_stop FROM departure_facts GROUP BY ALL)
JOIN (
    SELECT stop_id, count(DISTINCT route_id) AS distinct_routes FROM scheduled_departures GROUP BY ALL
) USING (stop_id)
