-- uses: trip_legs
WITH RECURSIVE links AS (SELECT from_stop_id AS a, to_stop_id AS b FROM trip_legs),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
roots (node, root) USING KEY (node) AS (
    SELECT DISTINCT stop_id, stop_id FROM ordered_calls
    UNION ALL
    SELECT b, min(changed.root)
    FROM roots AS changed
    JOIN both_ways ON a = changed.node
    JOIN recurring.roots AS known ON known.node = b AND changed.root < known.root
    GROUP BY b
)
SELECT node AS stop_id, root AS component_id, count(*) OVER (PARTITION BY root) AS component_size
FROM roots
