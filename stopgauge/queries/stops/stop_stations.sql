-- uses: clean_stops
SELECT stop_id, coalesce(min(parent_station_id), stop_id) AS station_id
FROM clean_stops
WHERE stop_id IS NOT NULL
GROUP BY stop_id
