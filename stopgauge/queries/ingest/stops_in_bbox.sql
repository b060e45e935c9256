-- uses: located_stops
SELECT * EXCLUDE (lat, lon, is_boarding)
FROM located_stops
WHERE lat BETWEEN 52.20 AND 52.85 AND lon BETWEEN 4.35 AND 5.35
