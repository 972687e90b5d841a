-- Each category's correlation with precipitation.
-- uses: shown_zone_mart
WITH zones AS (
    SELECT
        offense_category AS category, month_start, zcta, sum(offense_count) AS total, sum(month_total_precip_mm) AS mm
    FROM shown_zone_mart
    GROUP BY ALL
),
months AS (
    SELECT category, month_start, sum(total) AS total, round(avg(mm), 10) AS mm
    FROM zones
    WHERE mm IS NOT NULL
    GROUP BY ALL
),
fits AS (
    SELECT category, nullif(corr(total, mm), 'nan') AS r, count(*) AS months, avg(total) AS mean
    FROM months
    GROUP BY ALL
)
SELECT category, round(r::DECIMAL(38, 9), 3)::DOUBLE AS r_precip, months, round(mean)::BIGINT AS avg_offenses
FROM fits
WHERE category IS NOT NULL AND months >= 6
ORDER BY r DESC, category
