-- Totals for every subset of month, neighborhood and category.
-- uses: mart_neighborhood
SELECT
    subset & 1 > 0 AS by_month,
    subset & 2 > 0 AS by_neighborhood,
    subset & 4 > 0 AS by_category,
    if(by_month, report_month, NULL) AS report_month,
    if(by_neighborhood, neighborhood, NULL) AS neighborhood,
    if(by_category, offense_category, NULL) AS offense_category,
    sum(offense_count)::BIGINT AS total
FROM (SELECT *, unnest(range(8)) AS subset FROM mart_neighborhood)
GROUP BY ALL
