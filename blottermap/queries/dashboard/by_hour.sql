-- The total per hour of the day.
-- uses: parsed_offenses
SELECT occur_hour AS hour, sum(amount)::BIGINT AS total
FROM parsed_offenses
WHERE occur_hour IS NOT NULL AND occur_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
