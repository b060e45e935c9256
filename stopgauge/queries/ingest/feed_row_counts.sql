SELECT 'stops' AS table_name, count(*) AS row_count FROM stops
UNION ALL SELECT 'stop_times', count(*) FROM stop_times
UNION ALL SELECT 'trips', count(*) FROM trips
UNION ALL SELECT 'routes', count(*) FROM routes
UNION ALL SELECT 'calendar_dates', count(*) FROM calendar_dates
