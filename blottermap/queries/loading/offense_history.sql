-- The periods of every record, from its copies at the start and after each sound run that restates it.
-- uses: loadable_records
WITH held AS (
    SELECT struct_pack(*COLUMNS(* EXCLUDE (_loaded_at))) AS record, _loaded_at AS run_at, count(*) AS copies
    FROM (
        SELECT * REPLACE (NULL AS _loaded_at) FROM offenses
        UNION ALL
        SELECT * EXCLUDE (is_newest) FROM loadable_records
    )
    GROUP BY ALL
),
reloads AS (SELECT DISTINCT run_at, file_year FROM check_offense_files WHERE run_ok),
cleared AS (
    SELECT record, reloads.run_at, 0 FROM held JOIN reloads ON right(trim(record.report_month_year, ' '), 4) = file_year
),
changes AS (
    SELECT record, run_at, max(copies) AS copies
    FROM (FROM held UNION ALL FROM cleared)
    GROUP BY record, run_at
    QUALIFY max(copies) IS DISTINCT FROM lag(max(copies)) OVER (PARTITION BY record ORDER BY run_at NULLS FIRST)
)
SELECT
    record.*, copies, run_at AS valid_from,
    lead(run_at) OVER (PARTITION BY record ORDER BY run_at NULLS FIRST) AS valid_to
FROM changes
QUALIFY copies > 0
