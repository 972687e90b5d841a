-- Each zone's label point against the boundaries.
-- uses: point_covers
WITH zones AS (
    SELECT zcta, geom IS NOT NULL AS has_geometry, intpt_lat, intpt_lon
    FROM stg_zone_geometry FULL JOIN stg_zone_points USING (zcta)
)
SELECT
    zones.*,
    CASE WHEN has_geometry AND intpt_lat IS NOT NULL
        THEN coalesce(list_contains(all_zones, zones.zcta), false) END AS inside_own,
    point_covers.zcta AS covering_zcta
FROM zones LEFT JOIN point_covers ON release = 'stored' AND x = intpt_lon AND y = intpt_lat
