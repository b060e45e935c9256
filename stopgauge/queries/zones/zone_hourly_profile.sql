-- uses: scheduled_departures, stop_codes
SELECT
    buurtcode,
    departure_seconds // 3600 % 24 AS clock_hour,
    sum(days_per_week::DECIMAL(18, 2))::DOUBLE AS departures_per_week,
    departures_per_week / sum(departures_per_week::DECIMAL(18, 2)) OVER (PARTITION BY buurtcode)
        AS share
FROM scheduled_departures
JOIN stop_codes USING (stop_id)
WHERE departure_seconds IS NOT NULL
GROUP BY buurtcode, clock_hour
HAVING departures_per_week > 0
