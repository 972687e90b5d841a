-- Distinct census measure texts with the number read from each.
-- uses: national_acs_text
SELECT
    column_name,
    raw_value,
    if(column_name = 'median_household_income', try_cast(digits AS INT), try_cast(digits AS BIGINT)) AS parsed_value,
    count(*) AS row_count
FROM national_acs_text UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (population, poverty_universe, poverty_count, median_household_income)
),
LATERAL (SELECT regexp_extract(raw_value, '^[\s\pZ]*([0-9]+)[\s\pZ]*$', 1) AS digits)
GROUP BY ALL
