-- The offense table with each downloaded case as its latest sound run has it.
-- uses: loadable_records
WITH incoming AS (
    SELECT * EXCLUDE (is_newest)
    FROM loadable_records
    WHERE trim(case_number, ' ') <> ''
    QUALIFY _loaded_at = max(_loaded_at) OVER (PARTITION BY trim(case_number, ' '))
)
SELECT * FROM offenses ANTI JOIN incoming ON trim(offenses.case_number, ' ') = trim(incoming.case_number, ' ')
UNION ALL
SELECT * FROM incoming
