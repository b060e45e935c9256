-- uses: weekday_departures
SELECT
    stop_id,
    count(*) AS departures,
    min(t) AS first_seconds,
    max(t) AS last_seconds,
    max(gap) AS max_gap,
    median(gap) AS median_gap,
    sum(gap::BIGINT * gap) / (2 * sum(gap)) AS expected_wait,
    max(in_hour) AS peak_departures,
    first(t ORDER BY in_hour DESC, t) AS peak_start
FROM (
    SELECT
        *,
        nullif(t - lag(t) OVER by_time, 0) AS gap,
        count(*) OVER (by_time RANGE BETWEEN CURRENT ROW AND 3599 FOLLOWING) AS in_hour
    FROM weekday_departures
    WINDOW by_time AS (PARTITION BY stop_id ORDER BY t)
)
GROUP BY stop_id
