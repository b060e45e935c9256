-- uses: zone_rings
SELECT shape, part_index, ring_index, tail.x AS x1, tail.y AS y1, head.x AS x2, head.y AS y2
FROM (SELECT * EXCLUDE (ring), unnest(ring[:-2]) AS tail, unnest(ring[2:]) AS head FROM zone_rings)
