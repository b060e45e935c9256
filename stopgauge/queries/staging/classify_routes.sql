-- uses: typed_routes
SELECT route_id, route_short_name, route_long_name, route_category FROM typed_routes
