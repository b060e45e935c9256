-- uses: stop_stations, scheduled_departures
SELECT
    station_id,
    count(DISTINCT stop_id) AS stop_count,
    coalesce(sum(days_per_week::DECIMAL(18, 2))::DOUBLE, 0) AS departures_per_week,
    count(DISTINCT route_id) AS distinct_routes
FROM stop_stations
LEFT JOIN scheduled_departures USING (stop_id)
GROUP BY station_id
