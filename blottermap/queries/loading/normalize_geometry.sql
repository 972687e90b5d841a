-- All national boundary features as multipolygons.
WITH features AS (
    SELECT
        feature_no,
        regexp_replace(doc ->> '$.properties.ZCTA5CE20', '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS zcta,
        doc ->> '$.geometry.type' AS kind,
        doc -> '$.geometry.coordinates' AS coordinates
    FROM (SELECT feature_no, try_cast(feature_json AS JSON) AS doc FROM boundary_features)
)
SELECT feature_no, zcta, if(kind = 'Polygon', json_array(coordinates), coordinates)::DOUBLE[][][][] AS geom
FROM features
WHERE kind IN ('Polygon', 'MultiPolygon') AND zcta <> ''
