-- The region's multipolygons.
-- uses: normalize_geometry, scan_region_zones
SELECT * FROM normalize_geometry SEMI JOIN scan_region_zones USING (zcta)
