-- The mean total and weather of each calendar month.
-- uses: agg_monthly_series
SELECT
    month(month_start)::INTEGER AS month_num,
    strftime(month_start, '%b') AS month_name,
    round(avg(total))::BIGINT AS avg_offenses,
    round(avg(high_c)::DECIMAL(38, 9), 1)::DOUBLE AS avg_high_c,
    round(avg(dashboard_precip_mm)::DECIMAL(38, 9), 1)::DOUBLE AS avg_precip_mm
FROM agg_monthly_series
GROUP BY ALL
ORDER BY ALL
