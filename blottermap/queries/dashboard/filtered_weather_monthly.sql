-- Each month's total beside its weather, for every filter set.
-- uses: selected_zone_rows
SELECT
    filter_id,
    strftime(month_start, '%Y-%m-%d') AS month,
    sum(offense_count)::BIGINT AS total,
    round(max(month_avg_high_temp_c)::DECIMAL(38, 9), 1)::DOUBLE AS avg_high_c,
    round((fsum(month_total_precip_mm) / count(DISTINCT zcta))::DECIMAL(38, 9), 1)::DOUBLE AS avg_precip_mm
FROM selected_zone_rows
WHERE month_start IS NOT NULL
GROUP BY ALL
