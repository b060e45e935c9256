-- uses: service_by_zone
SELECT *, 1000 * departures_per_week / nullif(population, 0) AS departures_per_1000
FROM (
    SELECT buurtcode, min(gemeentecode) AS gemeentecode, sum(aantal_inwoners)::BIGINT AS population
    FROM real_zones
    WHERE buurtcode IS NOT NULL
    GROUP BY buurtcode
) AS coded, LATERAL (
    SELECT coalesce(sum(departures_per_week::DECIMAL(18, 2))::DOUBLE, 0) AS departures_per_week
    FROM service_by_zone
    WHERE service_by_zone.buurtcode = coded.buurtcode
)
