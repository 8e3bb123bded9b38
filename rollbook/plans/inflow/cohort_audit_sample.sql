WITH laid_out AS (
    SELECT *, sum(opening_balance) OVER (ORDER BY branch_id, deal_id) AS running_balance,
           sum(opening_balance) OVER () AS total
    FROM (SELECT DISTINCT deal_id, branch_id, opening_balance FROM (${performing_cohort}))
)
SELECT deal_id, branch_id, opening_balance, running_balance, CAST(count(*) AS INTEGER) AS hits
FROM laid_out
JOIN range(1, 201) AS points (k)
    ON (running_balance - opening_balance) * 400 < total * (2 * k - 1)
   AND total * (2 * k - 1) <= running_balance * 400
GROUP BY ALL
