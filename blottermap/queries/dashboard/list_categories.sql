-- The categories of the mart.
-- uses: mart_neighborhood
SELECT offense_category FROM mart_neighborhood GROUP BY ALL HAVING count(offense_category) > 0 ORDER BY ALL
