-- uses: departures_per_1000_residents, zone_neighbours
WITH RECURSIVE links AS (
    SELECT buurtcode_a AS a, buurtcode_b AS b FROM zone_neighbours
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
roots (node, root) USING KEY (node) AS (
    SELECT buurtcode, buurtcode FROM departures_per_1000_residents WHERE departures_per_week = 0
    UNION ALL
    SELECT b, min(changed.root)
    FROM roots AS changed
    JOIN both_ways ON a = changed.node
    JOIN recurring.roots AS known ON known.node = b AND changed.root < known.root
    GROUP BY b
)
SELECT
    buurtcode, root AS region_id, count(*) OVER region AS region_zones,
    (sum(population) OVER region)::BIGINT AS region_population
FROM roots
JOIN departures_per_1000_residents ON buurtcode = node
WINDOW region AS (PARTITION BY root)
