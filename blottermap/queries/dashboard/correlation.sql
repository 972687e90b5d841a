-- Correlations of the monthly total with weather, over the months that have a temperature.
-- uses: agg_monthly_series
SELECT
    round(try_cast(corr(total, high_c) AS DECIMAL(38, 9)), 3)::DOUBLE AS r_temp,
    round(try_cast(corr(total, dashboard_precip_mm) AS DECIMAL(38, 9)), 3)::DOUBLE AS r_precip
FROM agg_monthly_series
WHERE high_c IS NOT NULL
