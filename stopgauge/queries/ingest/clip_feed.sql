-- uses: feed_row_counts, stops_in_bbox
WITH kept_calls AS (SELECT * FROM stop_times WHERE stop_id IN (SELECT stop_id FROM stops_in_bbox))
SELECT
    table_name,
    row_count AS rows_before,
    CASE table_name
        WHEN 'stops' THEN (SELECT count(*) FROM stops_in_bbox)
        WHEN 'stop_times' THEN (SELECT count(*) FROM kept_calls)
        WHEN 'trips' THEN (SELECT count(*) FROM trips WHERE trip_id IN (SELECT trip_id FROM kept_calls))
        ELSE row_count
    END AS rows_after
FROM feed_row_counts
