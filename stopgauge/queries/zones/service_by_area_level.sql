-- uses: service_by_zone
WITH areas (level, area_code) AS (
    SELECT 'district', wijkcode FROM real_zones
    UNION SELECT 'municipality', gemeentecode FROM real_zones
    UNION SELECT 'country', NULL
)
SELECT *, 1000 * departures_per_week / nullif(population, 0) AS departures_per_1000
FROM areas, LATERAL (
    SELECT coalesce(sum(aantal_inwoners), 0)::BIGINT AS population
    FROM real_zones
    WHERE area_code IS NOT DISTINCT FROM
        CASE level WHEN 'district' THEN wijkcode WHEN 'municipality' THEN gemeentecode END
), LATERAL (
    SELECT
        coalesce(sum(stops_in_buurt), 0)::BIGINT AS stop_count,
        coalesce(sum(departures_per_week::DECIMAL(18, 2))::DOUBLE, 0) AS departures_per_week
    FROM service_by_zone
    WHERE area_code IS NOT DISTINCT FROM
        CASE level WHEN 'district' THEN wijkcode WHEN 'municipality' THEN gemeentecode END
)
