-- Distinct raw times with the hour read from each.
SELECT 'occur_time' AS column_name, raw_value, CASE WHEN hour < 24 THEN hour END AS parsed_value, count(*) AS row_count
FROM (
    SELECT
        occur_time AS raw_value,
        try_cast(regexp_extract(occur_time, '^ *([0-9]{1,2}):?[0-9]{2} *$', 1) AS INTEGER) AS hour
    FROM offenses
)
GROUP BY ALL
