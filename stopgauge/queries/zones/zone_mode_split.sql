-- uses: scheduled_departures, stop_codes
SELECT
    buurtcode,
    sum(if(route_category = 'rail', days_per_week, 0)::DECIMAL(18, 2))::DOUBLE AS rail_per_week,
    sum(if(route_category = 'bus', days_per_week, 0)::DECIMAL(18, 2))::DOUBLE AS bus_per_week,
    sum(if(route_category = 'other', days_per_week, 0)::DECIMAL(18, 2))::DOUBLE AS other_per_week,
    count(DISTINCT route_id) AS distinct_routes,
    CASE greatest(rail_per_week, bus_per_week, other_per_week)
        WHEN rail_per_week THEN 'rail' WHEN bus_per_week THEN 'bus' ELSE 'other'
    END AS main_category
FROM scheduled_departures
JOIN stop_codes USING (stop_id)
GROUP BY buurtcode
