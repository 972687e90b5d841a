-- Distinct raw coordinates with the degrees read from each.
SELECT
    column_name,
    raw_value,
    try_cast(regexp_extract(raw_value, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS parsed_value,
    count(*) AS row_count
FROM offenses UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (open_data_lat, open_data_lon))
GROUP BY ALL
