-- uses: active_service_dates
SELECT DISTINCT service_id FROM active_service_dates WHERE service_date = DATE '2024-03-12'
