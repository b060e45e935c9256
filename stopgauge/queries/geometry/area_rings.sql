WITH bracketed AS (
    SELECT area_id, outline_wkt AS wkt
    FROM study_areas
    WHERE regexp_full_match(
        regexp_replace(regexp_replace(upper(outline_wkt), '\([^()]*\)', 'r', 'g'), '\s', '', 'g'),
        'POLYGON\(r(,r)*\)|MULTIPOLYGON\(\(r(,r)*\)(,\(r(,r)*\))*\)'
    )
)
SELECT *
FROM (
    SELECT
        area_id, part_index, generate_subscripts(rings, 1) - 1 AS ring_index,
        [
            {'x': try_cast(v[1] AS DOUBLE), 'y': if(len(v) = 2, try_cast(v[2] AS DOUBLE), NULL)}
            FOR v IN [regexp_extract_all(pair, '\S+') FOR pair IN string_split(unnest(rings), ',')]
        ] AS ring
    FROM (
        SELECT
            area_id, generate_subscripts(parts, 1) - 1 AS part_index,
            regexp_extract_all(unnest(parts), '\(([^()]*)\)', 1) AS rings
        FROM (
            SELECT area_id, regexp_extract_all(wkt, '\((\s*\([^()]*\)\s*,?)+\)') AS parts FROM bracketed
        )
    )
)
QUALIFY bool_and(
    len(ring) >= 4 AND ring[1] = ring[-1]
    AND len([v FOR v IN ring IF abs(v.x) <= 180 AND abs(v.y) <= 90]) = len(ring)
) OVER (PARTITION BY area_id)
