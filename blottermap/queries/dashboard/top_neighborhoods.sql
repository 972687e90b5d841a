-- The 15 neighborhoods with the largest totals.
-- uses: mart_neighborhood
SELECT *, row_number() OVER (ORDER BY total DESC, neighborhood)::INTEGER AS rank_no
FROM (SELECT neighborhood, sum(offense_count)::BIGINT AS total FROM mart_neighborhood GROUP BY ALL)
WHERE neighborhood IS NOT NULL
QUALIFY rank_no <= 15
ORDER BY rank_no
