-- uses: departure_facts, merge_trip_revisions
WITH revised AS (
    SELECT
        stop_id, service_id, route_category, days_per_week,
        count(*) AS departures_per_service_day,
        count(DISTINCT route_id) AS distinct_routes,
        sum(days_per_week::DECIMAL(18, 2))::DOUBLE AS departures_per_week
    FROM clean_stop_times
    JOIN merge_trip_revisions USING (trip_id)
    JOIN service_frequency USING (service_id)
    JOIN classify_routes USING (route_id)
    GROUP BY ALL
)
SELECT
    coalesce(o.stop_id, n.stop_id) AS stop_id,
    coalesce(o.service_id, n.service_id) AS service_id,
    coalesce(o.route_category, n.route_category) AS route_category,
    CASE WHEN o.service_id IS NULL THEN 'insert' WHEN n.service_id IS NULL THEN 'delete'
        ELSE 'update' END AS change,
    o.departures_per_week AS old_departures_per_week,
    n.departures_per_service_day, n.distinct_routes, n.departures_per_week
FROM departure_facts AS o
FULL JOIN revised AS n ON o.stop_id IS NOT DISTINCT FROM n.stop_id
    AND o.service_id = n.service_id AND o.route_category = n.route_category
WHERE o.departures_per_service_day IS DISTINCT FROM n.departures_per_service_day
    OR o.distinct_routes IS DISTINCT FROM n.distinct_routes
