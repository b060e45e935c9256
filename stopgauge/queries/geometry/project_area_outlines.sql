-- uses: area_vertices, grid_positions
SELECT * EXCLUDE (lon, lat) FROM area_vertices JOIN grid_positions USING (lon, lat)
