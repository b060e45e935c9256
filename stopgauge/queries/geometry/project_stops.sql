-- uses: clean_stops, grid_positions
SELECT stop_id, stop_longitude, stop_latitude, x, y
FROM clean_stops
LEFT JOIN grid_positions ON lon = stop_longitude AND lat = stop_latitude
