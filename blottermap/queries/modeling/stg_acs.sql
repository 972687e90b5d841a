-- Census figures with the poverty rate.
SELECT
    * EXCLUDE (_loaded_at) REPLACE (trim(zcta, ' ') AS zcta, trim(acs_year, ' ') AS acs_year),
    100e0 * poverty_count / nullif(greatest(poverty_universe, 0), 0) AS poverty_rate_pct,
    _loaded_at
FROM acs_zcta
WHERE trim(zcta, ' ') <> ''
