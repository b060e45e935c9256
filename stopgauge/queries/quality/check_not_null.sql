-- uses: clean_stop_times
SELECT 'trip_id' AS column_name, * FROM clean_stop_times WHERE trip_id IS NULL
UNION ALL
SELECT 'stop_id', * FROM clean_stop_times WHERE stop_id IS NULL
