-- uses: clean_stop_times, service_frequency, classify_routes
SELECT trip_id, stop_id, service_id, route_id, route_category, days_per_week, departure_seconds
FROM clean_stop_times
JOIN trips USING (trip_id)
JOIN service_frequency USING (service_id)
JOIN classify_routes USING (route_id)
