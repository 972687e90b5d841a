-- The first and last report month.
-- uses: trend
SELECT min(month) AS min_month, max(month) AS max_month FROM trend
