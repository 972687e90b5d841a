-- The total per category.
-- uses: category_by_year
SELECT category, sum(total)::BIGINT AS total FROM category_by_year GROUP BY ALL ORDER BY 2 DESC, 1
