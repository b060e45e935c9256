-- uses: service_by_stop, assign_stops_to_zones
SELECT
    buurtcode, buurtnaam, wijkcode, gemeentecode, gemeentenaam,
    count(DISTINCT stop_id) AS stops_in_buurt,
    sum(departures_per_week::DECIMAL(18, 2))::DOUBLE AS departures_per_week
FROM service_by_stop
JOIN assign_stops_to_zones USING (stop_id)
GROUP BY ALL
