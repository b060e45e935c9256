-- uses: weekday_departures, stop_stations
WITH at_station AS (SELECT * FROM weekday_departures JOIN stop_stations USING (stop_id)),
trains AS (SELECT * FROM at_station WHERE route_category = 'rail')
SELECT
    bus.station_id,
    count(*) AS bus_calls,
    count(*) FILTER (trains.t - bus.t <= 1800) AS connected_calls,
    avg(trains.t - bus.t) FILTER (trains.t - bus.t <= 1800) AS mean_wait_seconds
FROM at_station AS bus
ASOF LEFT JOIN trains ON bus.station_id = trains.station_id AND bus.t + 180 <= trains.t
WHERE bus.route_category = 'bus' AND bus.station_id IN (SELECT station_id FROM trains)
GROUP BY ALL
