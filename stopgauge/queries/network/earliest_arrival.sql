-- uses: ordered_calls, busiest_stop, weekday_services
WITH RECURSIVE rides AS (
    SELECT a.stop_id AS boards, a.departure, b.stop_id AS leaves, b.arrival
    FROM ordered_calls AS a
    JOIN ordered_calls AS b ON b.trip_id = a.trip_id AND b.position > a.position
    WHERE b.arrival >= a.departure
        AND a.trip_id IN (SELECT trip_id FROM trips JOIN weekday_services USING (service_id))
),
reached (stop_id, arrival_seconds) USING KEY (stop_id) AS (
    SELECT stop_id, 28800 FROM busiest_stop
    UNION ALL
    SELECT leaves, min(arrival)
    FROM reached
    JOIN rides ON boards = reached.stop_id AND departure >= reached.arrival_seconds
    LEFT JOIN recurring.reached AS known ON known.stop_id = leaves
    WHERE known.stop_id IS NULL OR arrival < known.arrival_seconds
    GROUP BY leaves
)
SELECT * FROM reached
