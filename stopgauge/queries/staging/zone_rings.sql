-- uses: zone_shapes
SELECT *
FROM (
    SELECT
        shape, part_index, generate_subscripts(rings, 1) - 1 AS ring_index,
        [
            {'x': try_cast(v[1] AS DOUBLE), 'y': if(len(v) = 2, try_cast(v[2] AS DOUBLE), NULL)}
            FOR v IN [regexp_extract_all(pair, '\S+') FOR pair IN string_split(unnest(rings), ',')]
        ] AS ring
    FROM (
        SELECT
            shape, generate_subscripts(parts, 1) - 1 AS part_index,
            regexp_extract_all(unnest(parts), '\(([^()]*)\)', 1) AS rings
        FROM (
            SELECT shape, regexp_extract_all(wkt, '\((\s*\([^()]*\)\s*,?)+\)') AS parts FROM zone_shapes
        )
    )
)
QUALIFY bool_and(len(ring) >= 4 AND ring[1] = ring[-1]) OVER (PARTITION BY shape)
