-- Distinct raw counts with the number read from each.
SELECT
    'offense_count' AS column_name,
    offense_count AS raw_value,
    try_cast(regexp_extract(offense_count, '^ *([0-9]+) *$', 1) AS INTEGER) AS parsed_value,
    count(*) AS row_count
FROM offenses
GROUP BY ALL
