-- uses: scheduled_departures, stop_codes
SELECT
    buurtcode,
    count(*) AS journeys,
    sum(days_per_week::DECIMAL(18, 2))::DOUBLE AS journeys_per_week
FROM (
    SELECT DISTINCT buurtcode, trip_id, service_id, days_per_week
    FROM scheduled_departures
    JOIN stop_codes USING (stop_id)
)
GROUP BY ALL
