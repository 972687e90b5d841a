-- The neighborhood mart.
-- uses: parsed_offenses
SELECT
    report_month_year, neighborhood, offense_category, offense_type, report_month, sum(amount)::BIGINT AS offense_count
FROM parsed_offenses
GROUP BY ALL
HAVING report_month_year IS NOT NULL
