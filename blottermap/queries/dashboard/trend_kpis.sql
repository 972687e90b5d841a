-- Month-over-month and year-over-year change of the total.
-- uses: parsed_offenses
WITH months AS (
    SELECT report_month, sum(amount)::BIGINT AS total FROM parsed_offenses WHERE report_month IS NOT NULL GROUP BY ALL
)
SELECT
    strftime(this.report_month, '%Y-%m') AS month,
    this.total,
    round((100 * (this.total - m.total) / nullif(m.total, 0))::DECIMAL(38, 9), 1)::DOUBLE AS mom_pct,
    round((100 * (this.total - y.total) / nullif(y.total, 0))::DECIMAL(38, 9), 1)::DOUBLE AS yoy_pct
FROM months this
LEFT JOIN months m ON m.report_month + INTERVAL 1 MONTH = this.report_month
LEFT JOIN months y ON y.report_month + INTERVAL 1 YEAR = this.report_month
ORDER BY month
