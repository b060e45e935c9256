-- uses: ordered_calls, stop_codes, service_frequency
WITH visits AS (SELECT * FROM ordered_calls JOIN stop_codes USING (stop_id))
SELECT
    from_buurtcode,
    to_buurtcode,
    count(*) AS journeys,
    sum(days_per_week::DECIMAL(18, 2))::DOUBLE AS journeys_per_week
FROM (
    SELECT DISTINCT
        a.buurtcode AS from_buurtcode, b.buurtcode AS to_buurtcode, trip_id, service_id, days_per_week
    FROM visits AS a
    JOIN visits AS b USING (trip_id)
    JOIN trips USING (trip_id)
    JOIN service_frequency USING (service_id)
    WHERE a.position < b.position AND a.buurtcode != b.buurtcode
)
GROUP BY ALL
