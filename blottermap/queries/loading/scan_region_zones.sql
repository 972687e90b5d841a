-- The zones with a county in one of the region's states.
SELECT DISTINCT regexp_extract(split_part(line_text, '|', 2), '[0-9]+') AS zcta
FROM zone_county_lines
WHERE NOT starts_with(line_text, 'OID_ZCTA5_20')
    AND regexp_full_match(split_part(line_text, '|', 2), '[\s\pZ]*[0-9]{5}[\s\pZ]*')
    AND regexp_matches(split_part(line_text, '|', 10), '^[\s\pZ]*(41|53)')
