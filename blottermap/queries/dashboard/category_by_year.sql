-- The total per report year and category.
-- uses: parsed_offenses
SELECT year(report_month)::INTEGER AS year, offense_category AS category, sum(amount)::BIGINT AS total
FROM parsed_offenses
WHERE category IS NOT NULL AND report_month_year IS NOT NULL
GROUP BY ALL
ORDER BY year, total DESC, category
