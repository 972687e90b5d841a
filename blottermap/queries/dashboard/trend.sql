-- The total per report label.
-- uses: parsed_offenses
SELECT strftime(report_month, '%Y-%m') AS month, report_month_year AS month_label, sum(amount)::BIGINT AS total
FROM parsed_offenses
WHERE month_label IS NOT NULL
GROUP BY ALL
ORDER BY ALL
