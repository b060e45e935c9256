-- uses: scheduled_departures, weekday_services
SELECT stop_id, route_category, departure_seconds AS t
FROM scheduled_departures
JOIN weekday_services USING (service_id)
WHERE stop_id IS NOT NULL AND t IS NOT NULL
