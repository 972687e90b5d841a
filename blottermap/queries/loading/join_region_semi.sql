-- The region's rows of the census responses, as text.
-- uses: national_acs_text, scan_region_zones
SELECT * FROM national_acs_text SEMI JOIN scan_region_zones USING (zcta)
