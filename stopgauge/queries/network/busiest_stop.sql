SELECT stop_id FROM stop_times WHERE stop_id IS NOT NULL
GROUP BY stop_id
ORDER BY count(*) DESC, stop_id
LIMIT 1
