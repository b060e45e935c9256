SELECT shape, wkt
FROM (SELECT DISTINCT md5(geometry) AS shape, try(st_astext(st_geomfromwkb(geometry))) AS wkt FROM buurten)
WHERE regexp_matches(wkt, '^(MULTI)?POLYGON (EMPTY|\()')
