-- Distinct raw report labels with the month read from each.
WITH months AS (
    SELECT month::INTEGER AS month, lower(monthname(make_date(2000, month, 1))) AS name FROM range(1, 13) t(month)
),
labels AS (
    SELECT report_month_year, regexp_extract(report_month_year, '^ *([A-Za-z]+) +([0-9]{4}) *$', ['name', 'y']) AS part
    FROM offenses
)
SELECT
    'report_month_year' AS column_name,
    report_month_year AS raw_value,
    make_date(nullif(try_cast(part.y AS INTEGER), 0), month, 1) AS parsed_value,
    count(*) AS row_count
FROM labels LEFT JOIN months ON lower(part.name) = months.name
GROUP BY ALL
