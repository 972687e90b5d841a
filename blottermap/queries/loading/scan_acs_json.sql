-- The region's census figures.
-- uses: join_region_semi
SELECT * REPLACE (try_cast(median_household_income AS INTEGER) AS median_household_income)
FROM (
    SELECT
        file_name, zcta, acs_year,
        try_cast(
            regexp_extract(COLUMNS(* EXCLUDE (file_name, zcta, acs_year)), '^[\s\pZ]*([0-9]+)[\s\pZ]*$', 1) AS BIGINT
        )
    FROM join_region_semi
)
