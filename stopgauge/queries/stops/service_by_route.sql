-- uses: scheduled_departures
SELECT
    route_id,
    route_category,
    sum(days_per_week::DECIMAL(18, 2))::DOUBLE AS departures_per_week,
    sum(if(nth = 1, days_per_week, 0)::DECIMAL(18, 2))::DOUBLE AS journeys_per_week,
    count(DISTINCT stop_id) AS stop_count,
    min(departure_seconds) AS first_departure_seconds,
    max(departure_seconds) AS last_departure_seconds
FROM (
    SELECT *, row_number() OVER (PARTITION BY route_id, route_category, trip_id, service_id) AS nth
    FROM scheduled_departures
)
GROUP BY ALL
