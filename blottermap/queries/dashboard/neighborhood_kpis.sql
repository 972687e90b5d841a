-- Monthly change and trailing total per neighborhood and category.
-- uses: parsed_offenses
WITH months AS (
    SELECT neighborhood, offense_category, report_month, sum(amount)::BIGINT AS total FROM parsed_offenses GROUP BY ALL
),
compared AS (
    SELECT
        this.*,
        nullif(sum(past.total) FILTER (date_diff('month', past.report_month, this.report_month) = 1), 0) AS m,
        nullif(sum(past.total) FILTER (date_diff('month', past.report_month, this.report_month) = 12), 0) AS y,
        sum(past.total) FILTER (date_diff('month', past.report_month, this.report_month) < 12) AS twelve
    FROM months this JOIN months past USING (neighborhood, offense_category)
    WHERE past.report_month <= this.report_month
    GROUP BY ALL
)
SELECT
    neighborhood, offense_category, report_month, total,
    round((100 * (total - m) / m)::DECIMAL(38, 9), 1)::DOUBLE AS mom_pct,
    round((100 * (total - y) / y)::DECIMAL(38, 9), 1)::DOUBLE AS yoy_pct,
    twelve::BIGINT AS trailing_12_total
FROM compared
