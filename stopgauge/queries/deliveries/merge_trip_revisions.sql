-- uses: usable_revisions
SELECT trip_id, route_id, service_id, trip_headsign, direction_id, revision_id
FROM usable_revisions
WHERE age = 1 AND change_type = 'upsert'
UNION ALL BY NAME
SELECT * FROM trips ANTI JOIN usable_revisions USING (trip_id)
