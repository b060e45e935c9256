SELECT trip_id, route_id, service_id, nullif(trip_headsign, '') AS trip_headsign FROM trips
