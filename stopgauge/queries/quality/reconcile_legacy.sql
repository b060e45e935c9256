-- uses: legacy_service_level, service_by_stop
WITH figures AS (
    SELECT
        (SELECT count(*) FROM legacy_service_level ANTI JOIN service_by_stop USING (stop_id))
            + (SELECT count(*) - count(stop_id) FROM service_by_stop) AS only_in_legacy,
        (SELECT count(*) FROM service_by_stop ANTI JOIN legacy_service_level USING (stop_id))
            AS only_in_new,
        (SELECT sum(departures_per_week)::BIGINT FROM legacy_service_level) AS legacy_total,
        (SELECT sum(departures_per_week::DECIMAL(18, 2))::DOUBLE FROM service_by_stop) AS new_total
)
SELECT
    *,
    only_in_legacy + only_in_new = 0 AS keys_match,
    coalesce(new_total >= legacy_total, false) AS total_not_lower,
    keys_match AND total_not_lower AS passed,
    'The legacy count ignores how many days a week a service runs: a Sunday-only trip weighs as '
        || 'much as one that runs on every weekday.' AS explanation
FROM figures
