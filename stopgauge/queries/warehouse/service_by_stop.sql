-- uses: clean_stops, departure_facts
SELECT stop_id, stop_name, stop_latitude, stop_longitude, served.*
FROM clean_stops, LATERAL (
    SELECT
        coalesce(sum(departures_per_week::DECIMAL(18, 2))::DOUBLE, 0) AS departures_per_week,
        coalesce(max(distinct_routes), 0) AS routes_serving_stop
    FROM departure_facts
    WHERE departure_facts.stop_id = clean_stops.stop_id
) AS served
