-- uses: assign_stops_to_zones, stop_totals
SELECT
    gemeentecode,
    (row_number() OVER (area ORDER BY departures_per_week DESC, stop_id))::INTEGER AS position,
    stop_id,
    departures_per_week,
    departures_per_week / sum(departures_per_week::DECIMAL(18, 2)) OVER area AS share
FROM (SELECT DISTINCT gemeentecode, stop_id FROM assign_stops_to_zones)
JOIN stop_totals USING (stop_id)
WHERE gemeentecode IS NOT NULL AND departures_per_week > 0
WINDOW area AS (PARTITION BY gemeentecode)
QUALIFY position <= 5
