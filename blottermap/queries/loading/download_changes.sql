-- The cases whose sorted lists of old and new records differ.
-- uses: loadable_records
WITH old AS (SELECT * EXCLUDE (_loaded_at) FROM offenses),
new AS (SELECT * EXCLUDE (_loaded_at, is_newest) FROM loadable_records WHERE is_newest),
cases AS (
    SELECT
        trim(record.case_number, ' ') AS case_number,
        coalesce(list_sort(list(record) FILTER (side = 'old')), []) AS before,
        coalesce(list_sort(list(record) FILTER (side = 'new')), []) AS after
    FROM (SELECT 'old' AS side, old AS record FROM old UNION ALL SELECT 'new', new FROM new)
    WHERE right(record.report_month_year, 4) IN (SELECT file_year FROM check_offense_files WHERE run_ok)
    GROUP BY 1
)
SELECT
    case_number,
    CASE WHEN len(before) = 0 THEN 'added' WHEN len(after) = 0 THEN 'withdrawn' ELSE 'corrected' END AS change_kind,
    len(before) AS old_rows,
    len(after) AS new_rows
FROM cases
WHERE case_number <> '' AND before IS DISTINCT FROM after
