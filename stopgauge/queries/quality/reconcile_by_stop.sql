-- uses: legacy_service_level, service_by_stop
SELECT
    stop_id, legacy_departures, new_departures,
    CASE
        WHEN new_departures IS NULL THEN 'only_in_legacy'
        WHEN legacy_departures IS NULL THEN 'only_in_new'
        ELSE ['lower', 'equal', 'higher'][sign(new_departures - legacy_departures) + 2]
    END AS outcome,
    new_departures / legacy_departures AS ratio
FROM (
    SELECT stop_id, sum(departures_per_week)::BIGINT AS legacy_departures
    FROM legacy_service_level GROUP BY ALL
)
FULL JOIN (
    SELECT stop_id, sum(departures_per_week::DECIMAL(18, 2))::DOUBLE AS new_departures
    FROM service_by_stop GROUP BY ALL
) USING (stop_id)
WHERE stop_id IS NOT NULL
