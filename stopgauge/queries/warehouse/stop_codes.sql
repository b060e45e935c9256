-- uses: assign_stops_to_zones
SELECT DISTINCT stop_id, buurtcode
FROM assign_stops_to_zones
WHERE stop_id IS NOT NULL AND buurtcode IS NOT NULL
