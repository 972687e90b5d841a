-- Totals per neighborhood over 28 days from every Monday.
-- uses: parsed_offenses
SELECT neighborhood, window_start, window_start + 28 AS window_end, count(*) AS row_count, sum(amount)::BIGINT AS total
FROM (SELECT neighborhood, amount, report_date - unnest(range(28))::INTEGER AS window_start FROM parsed_offenses)
WHERE neighborhood IS NOT NULL AND isodow(window_start) = 1
GROUP BY ALL
