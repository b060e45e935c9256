-- uses: departures_per_1000_residents
WITH inhabited AS (
    SELECT buurtcode, gemeentecode, population AS p, departures_per_1000 AS r
    FROM departures_per_1000_residents
    WHERE population > 0
),
compared AS (
    SELECT
        a.*, sum(b.p) AS everyone, sum(b.p) FILTER (b.r <= a.r) AS not_above,
        sum(a.p * b.p * abs(a.r - b.r)) AS differences
    FROM inhabited AS a
    JOIN inhabited AS b ON a.gemeentecode IS NOT DISTINCT FROM b.gemeentecode
    GROUP BY ALL
)
SELECT
    gemeentecode,
    sum(p)::BIGINT AS population,
    sum(if(r = 0, p, 0))::BIGINT AS unserved_population,
    min(r) FILTER (2 * not_above >= everyone) AS median_per_1000,
    sum(differences) / nullif(2 * sum(p) * sum(p * r), 0) AS gini
FROM compared
GROUP BY gemeentecode
