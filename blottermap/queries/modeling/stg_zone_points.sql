-- Label points with a code and both coordinates.
SELECT * REPLACE (trim(zcta, ' ') AS zcta)
FROM zcta_reference
WHERE trim(zcta, ' ') <> '' AND intpt_lat + intpt_lon IS NOT NULL
