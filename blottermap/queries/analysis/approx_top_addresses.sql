-- The addresses with at least a thousandth of the rows, by counting all addresses.
SELECT trim(address, ' ') AS address, count(*) AS approx_rows
FROM offenses
WHERE trim(address, ' ') <> ''
GROUP BY 1
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
