-- uses: located_stops
SELECT
    stop_id, stop_name, lat AS stop_latitude, lon AS stop_longitude, '0' AS location_type,
    nullif(parent_station, '') AS parent_station_id
FROM located_stops
WHERE is_boarding
