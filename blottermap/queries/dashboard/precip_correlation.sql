-- The correlation of the monthly total with precipitation.
-- uses: agg_monthly_series
SELECT round(try_cast(corr(total, dashboard_precip_mm) AS DECIMAL(38, 9)), 3)::DOUBLE AS r_precip
FROM agg_monthly_series
