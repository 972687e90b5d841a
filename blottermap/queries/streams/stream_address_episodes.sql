-- Runs of offenses at one address with gaps of at most seven days.
-- uses: parsed_offenses
WITH days AS (
    SELECT address, event_date, count(*) AS row_count, sum(amount) AS total
    FROM parsed_offenses
    WHERE address IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
),
starts AS (
    SELECT address, event_date AS first_date
    FROM days
    QUALIFY coalesce(event_date - lag(event_date) OVER (PARTITION BY address ORDER BY event_date) > 7, true)
)
SELECT
    days.address,
    first_date,
    max(event_date) AS last_date,
    sum(row_count)::BIGINT AS row_count,
    sum(total)::BIGINT AS total
FROM days ASOF JOIN starts ON days.address = starts.address AND event_date >= first_date
GROUP BY ALL
