-- uses: area_rings
SELECT
    area_id, part_index::INTEGER AS part_index, ring_index::INTEGER AS ring_index,
    (generate_subscripts(ring, 1) - 1)::INTEGER AS vertex_index,
    unnest(ring).x AS lon, unnest(ring).y AS lat
FROM area_rings
