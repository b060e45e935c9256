-- uses: ordered_calls, busiest_stop
WITH RECURSIVE direct AS (
    SELECT DISTINCT a.stop_id AS boards, b.stop_id AS leaves
    FROM ordered_calls AS a
    JOIN ordered_calls AS b ON b.trip_id = a.trip_id AND b.position > a.position
),
reached (stop_id, rides) USING KEY (stop_id) AS (
    SELECT stop_id, 0 FROM busiest_stop
    UNION ALL
    SELECT DISTINCT leaves, rides + 1
    FROM reached
    JOIN direct ON boards = stop_id
    WHERE leaves NOT IN (SELECT stop_id FROM recurring.reached)
)
SELECT * FROM reached
