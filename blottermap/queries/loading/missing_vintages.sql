-- The published census years that are not stored.
-- uses: accepted_acs_files
SELECT unnest(generate_series(2022, greatest(max(acs_year::INTEGER), 2022)))::VARCHAR AS acs_year
FROM accepted_acs_files
EXCEPT
SELECT acs_year FROM acs_zcta
