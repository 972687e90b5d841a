-- Ordered pairs of zones that share vertices.
WITH vertices AS (SELECT DISTINCT zcta, unnest(flatten(flatten(geom))) AS vertex FROM zcta_geometry)
SELECT a.zcta, b.zcta AS neighbor_zcta, count(*) AS shared_vertices
FROM vertices a JOIN vertices b ON a.vertex = b.vertex AND a.zcta <> b.zcta
GROUP BY ALL
