-- For every offense location and label point, all zones that cover it, in the stored and the downloaded release.
-- Each ring is tested by counting crossings of a ray to the north, over all its edges and without a grid.
-- uses: parsed_offenses, stg_zone_geometry, stg_zone_points, scan_zone_features
WITH points AS (
    SELECT open_data_lon AS x, open_data_lat AS y FROM parsed_offenses
    UNION
    SELECT intpt_lon, intpt_lat FROM stg_zone_points
),
polygons AS MATERIALIZED (
    SELECT *, row_number() OVER () AS polygon
    FROM (
        SELECT 'stored' AS release, zcta, unnest(geom) AS rings FROM stg_zone_geometry
        UNION ALL
        SELECT 'downloaded', zcta, unnest(geom) FROM scan_zone_features
    )
),
edges AS MATERIALIZED (
    SELECT polygon, ring_no, a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (
        SELECT polygon, ring_no, unnest(ring) AS a, unnest(ring[2:] || ring[:1]) AS b
        FROM (SELECT polygon, unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_no FROM polygons)
    )
),
met AS (
    SELECT *, sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)) AS side
    FROM points JOIN edges ON x >= least(x1, x2) AND x <= greatest(x1, x2)
    WHERE isfinite(y)
),
per_ring AS (
    SELECT
        x, y, polygon, ring_no,
        bool_or(side = 0 AND y BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_ring,
        count_if((x1 > x) <> (x2 > x) AND side = sign(x1 - x2)) % 2 = 1 AS enclosed
    FROM met
    GROUP BY ALL
),
covered AS (
    SELECT x, y, polygon
    FROM per_ring
    GROUP BY ALL
    HAVING bool_or(ring_no = 1 AND (on_ring OR enclosed)) AND NOT bool_or(ring_no > 1 AND enclosed AND NOT on_ring)
)
SELECT release, x, y, min(zcta) AS zcta, list(zcta) AS all_zones FROM covered JOIN polygons USING (polygon) GROUP BY ALL
