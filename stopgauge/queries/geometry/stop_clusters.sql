-- uses: walking_transfers, stop_totals
WITH RECURSIVE links AS (
    SELECT stop_id_a AS a, stop_id_b AS b FROM walking_transfers WHERE distance_m <= 60
),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
roots (node, root) USING KEY (node) AS (
    SELECT stop_id, stop_id FROM placed_stops
    UNION ALL
    SELECT b, min(changed.root)
    FROM roots AS changed
    JOIN both_ways ON a = changed.node
    JOIN recurring.roots AS known ON known.node = b AND changed.root < known.root
    GROUP BY b
)
SELECT
    stop_id, root AS cluster_id, count(*) OVER cluster AS cluster_size,
    (sum(departures_per_week::DECIMAL(18, 2)) OVER cluster)::DOUBLE AS cluster_departures_per_week
FROM roots
JOIN stop_totals ON stop_id = node
WINDOW cluster AS (PARTITION BY root)
