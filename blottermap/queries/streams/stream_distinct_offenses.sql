-- The distinct raw records.
SELECT DISTINCT * EXCLUDE (_loaded_at) FROM offenses
