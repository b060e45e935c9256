-- uses: service_by_zone
SELECT comparison, grain_key, sum(child::DECIMAL(18, 2))::DOUBLE AS child_total,
    sum(parent::DECIMAL(18, 2))::DOUBLE AS parent_total
FROM (
    SELECT 'stop_total', '1', departures_per_week, NULL FROM service_by_stop
    UNION ALL SELECT 'stop_total', '1', NULL, departures_per_week FROM departure_facts
    UNION ALL SELECT 'zone_total', '1', departures_per_week, NULL FROM service_by_zone
    UNION ALL SELECT 'zone_total', '1', NULL, departures_per_week FROM service_by_stop
    UNION ALL SELECT 'per_stop', stop_id, departures_per_week, NULL FROM service_by_stop
    UNION ALL SELECT 'per_stop', stop_id, NULL, departures_per_week FROM departure_facts
) AS sides (comparison, grain_key, child, parent)
GROUP BY comparison, grain_key, grain_key IS NULL AND child IS NULL
HAVING abs(coalesce(child_total, 0) - coalesce(parent_total, 0)) > 0.001
