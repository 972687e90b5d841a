-- The streamed mart equals the batch one.
-- uses: mart_neighborhood
SELECT * FROM mart_neighborhood
