-- Each month's total beside its weather.
-- uses: agg_monthly_series
SELECT
    strftime(month_start, '%Y-%m-%d') AS month,
    total,
    round(high_c::DECIMAL(38, 9), 1)::DOUBLE AS avg_high_c,
    round(dashboard_precip_mm::DECIMAL(38, 9), 1)::DOUBLE AS avg_precip_mm
FROM agg_monthly_series
ORDER BY month
