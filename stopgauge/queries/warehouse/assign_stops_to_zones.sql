-- uses: clean_stops, shapes_around_stops, real_zones
SELECT stop_id, stop_name, buurtcode, buurtnaam, wijkcode, gemeentecode, gemeentenaam
FROM clean_stops
JOIN shapes_around_stops ON lon = stop_longitude AND lat = stop_latitude
JOIN real_zones USING (shape)
