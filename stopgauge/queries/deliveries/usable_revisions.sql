SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY published_at DESC, revision_id DESC) AS age
FROM (SELECT DISTINCT * FROM trip_revisions)
WHERE trip_id IS NOT NULL AND change_type IN ('upsert', 'delete')
