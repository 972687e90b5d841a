-- Distinct raw names with their cleaned form.
SELECT column_name, raw_value, nullif(trim(raw_value, ' '), '') AS parsed_value, count(*) AS row_count
FROM offenses UNPIVOT INCLUDE NULLS (
    raw_value FOR column_name IN (case_number, neighborhood, offense_category, offense_type, council_district)
)
GROUP BY ALL
