-- uses: area_vertices
SELECT
    area_id,
    CASE
        WHEN coalesce(outline_wkt, '') = '' THEN 'missing'
        WHEN regexp_full_match(upper(outline_wkt), '\s*(MULTI)?POLYGON\s+EMPTY\s*') THEN 'empty'
        WHEN vertex_count > 0 THEN 'ok'
        ELSE 'invalid'
    END AS status,
    sizes.* EXCLUDE (area_id)
FROM study_areas
LEFT JOIN (
    SELECT
        area_id,
        count_if(vertex_index = 0 AND ring_index = 0)::INTEGER AS part_count,
        count_if(vertex_index = 0 AND ring_index > 0)::INTEGER AS hole_count,
        count(*)::INTEGER AS vertex_count,
        min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
    FROM area_vertices
    GROUP BY area_id
) AS sizes USING (area_id)
