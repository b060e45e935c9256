-- uses: active_service_dates
SELECT
    service_id,
    count(*) AS total_service_days,
    min(service_date) AS service_start_date,
    max(service_date) AS service_end_date,
    round(count(*) / greatest((service_end_date - service_start_date) / 7, 1) * 100) / 100
        AS days_per_week
FROM active_service_dates
GROUP BY service_id
