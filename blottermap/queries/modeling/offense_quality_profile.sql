-- Missing, valid and unreadable values per load and column.
-- uses: parse_count, parse_coordinate, parse_us_date, parse_hour, parse_month_label
WITH verdicts AS (
    SELECT column_name, raw_value, parsed_value IS NOT NULL AS readable FROM parse_count
    UNION ALL SELECT column_name, raw_value, parsed_value IS NOT NULL FROM parse_coordinate
    UNION ALL SELECT column_name, raw_value, parsed_value IS NOT NULL FROM parse_us_date
    UNION ALL SELECT column_name, raw_value, parsed_value IS NOT NULL FROM parse_hour
    UNION ALL SELECT column_name, raw_value, parsed_value IS NOT NULL FROM parse_month_label
),
cells AS (
    SELECT _loaded_at, column_name, raw_value, coalesce(trim(raw_value, ' '), '') = '' AS missing
    FROM offenses UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        offense_count, open_data_lat, open_data_lon, occur_date, report_date, occur_time, report_month_year
    ))
)
SELECT
    _loaded_at, column_name,
    count(*) FILTER (missing) AS missing_rows,
    count(*) FILTER (readable) AS valid_rows,
    count(*) FILTER (NOT readable AND NOT missing) AS unreadable_rows
FROM cells LEFT JOIN verdicts USING (column_name, raw_value)
GROUP BY ALL
