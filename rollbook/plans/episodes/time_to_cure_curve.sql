WITH spells AS (
    SELECT CAST(date_trunc('month', start_date) AS DATE) AS start_month, cure_date,
           CAST(coalesce(cure_date, last_date) - start_date AS INTEGER) AS length
    FROM (${delinquency_episodes})
    WHERE start_seen
), steps AS (
    SELECT start_month, day_number, count(*) FILTER (length >= day_number) AS at_risk,
           count(cure_date) FILTER (length = day_number) AS cured
    FROM (SELECT DISTINCT start_month, length AS day_number FROM spells WHERE cure_date IS NOT NULL)
    JOIN spells USING (start_month)
    GROUP BY start_month, day_number
)
SELECT *, product(1 - cured / at_risk) OVER (PARTITION BY start_month ORDER BY day_number)
              AS still_overdue
FROM steps
