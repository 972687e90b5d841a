-- The mean total per calendar month and category.
-- uses: shown_zone_mart
SELECT month(month_start)::INTEGER AS month_num, category, round(avg(total)::DECIMAL(38, 9), 1)::DOUBLE AS avg_total
FROM (SELECT month_start, offense_category AS category, sum(offense_count) AS total FROM shown_zone_mart GROUP BY ALL)
WHERE category IS NOT NULL
GROUP BY ALL
ORDER BY ALL
