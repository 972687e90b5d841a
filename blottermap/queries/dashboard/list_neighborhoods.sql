-- The neighborhoods of the mart.
-- uses: mart_neighborhood
SELECT neighborhood FROM mart_neighborhood GROUP BY ALL HAVING count(neighborhood) > 0 ORDER BY ALL
