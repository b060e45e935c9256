-- uses: clean_stops
SELECT stop_id, radians(stop_latitude) AS lat, radians(stop_longitude) AS lon
FROM clean_stops
WHERE stop_id IS NOT NULL
    AND stop_latitude BETWEEN 50.7 AND 53.6 AND stop_longitude BETWEEN 3.3 AND 7.3
QUALIFY row_number() OVER (PARTITION BY stop_id ORDER BY stop_latitude, stop_longitude) = 1
