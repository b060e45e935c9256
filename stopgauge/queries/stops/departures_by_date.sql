-- uses: scheduled_departures
SELECT
    stop_id,
    service_date + departure_seconds // 86400 AS calendar_date,
    count(*) AS departures,
    count(*) FILTER (departure_seconds >= 86400) AS carried_over
FROM scheduled_departures
JOIN (SELECT DISTINCT * FROM active_service_dates) USING (service_id)
WHERE stop_id IS NOT NULL AND calendar_date IS NOT NULL
GROUP BY ALL
