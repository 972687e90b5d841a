-- Boundaries with a code and a shape.
SELECT * REPLACE (trim(zcta, ' ') AS zcta) FROM zcta_geometry WHERE trim(zcta, ' ') <> '' AND geom IS NOT NULL
