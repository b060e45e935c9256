-- uses: scheduled_departures
WITH true_days AS (
    SELECT service_id, service_date FROM active_service_dates
    WHERE service_id IS NOT NULL AND service_date IS NOT NULL
    EXCEPT
    SELECT service_id, service_date FROM dated_calendar WHERE exception_type = '2'
),
per_stop AS (
    SELECT
        stop_id,
        sum(days_per_week::DECIMAL(18, 2))::DOUBLE AS reported_per_week,
        coalesce(sum(days), 0)::BIGINT AS dated_departures,
        coalesce(7 * sum(days) / (SELECT max(service_date) - min(service_date) + 1 FROM true_days), 0)
            AS true_per_week
    FROM scheduled_departures
    LEFT JOIN (SELECT service_id, count(*) AS days FROM true_days GROUP BY ALL) USING (service_id)
    WHERE stop_id IS NOT NULL
    GROUP BY stop_id
)
SELECT *, reported_per_week / nullif(true_per_week, 0) AS ratio FROM per_stop
