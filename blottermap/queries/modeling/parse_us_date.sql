-- Distinct raw dates with the day read from each.
SELECT
    column_name,
    raw_value,
    CASE WHEN part.y <> '0000'
        THEN try(make_date(part.y::INTEGER, part.m::INTEGER, part.d::INTEGER)) END AS parsed_value,
    count(*) AS row_count
FROM (
    SELECT *, regexp_extract(raw_value, '^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *$', ['m', 'd', 'y']) AS part
    FROM offenses UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (occur_date, report_date))
)
GROUP BY ALL
