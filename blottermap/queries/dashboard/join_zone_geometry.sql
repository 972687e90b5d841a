-- Zone figures with the boundary.
-- uses: agg_zone_stats
SELECT * EXCLUDE (_loaded_at) FROM agg_zone_stats JOIN stg_zone_geometry USING (zcta)
