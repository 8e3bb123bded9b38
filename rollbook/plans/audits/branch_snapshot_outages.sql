WITH listed AS (
    SELECT DISTINCT deal_id, branch_id, as_of, true AS reported FROM loan_snapshot
), branch_days AS (
    SELECT branch_id, as_of, count(reported) AS delivered
    FROM (SELECT branch_id,
                 CAST(unnest(generate_series(min(as_of), (SELECT max(as_of) FROM listed),
                                             INTERVAL 1 DAY)) AS DATE) AS as_of
          FROM listed GROUP BY branch_id)
    LEFT JOIN listed USING (branch_id, as_of)
    WHERE branch_id != 1158 OR as_of = last_day(as_of)
    GROUP BY ALL
), collapses AS (
    SELECT branch_id, min(as_of) AS last_full_day
    FROM branch_days AS earlier
    WHERE delivered > 2 * (SELECT max(delivered) FROM branch_days
                           WHERE branch_id = earlier.branch_id AND as_of > earlier.as_of)
    GROUP BY ALL
), lives AS (
    SELECT deal_id, branch_id, min(as_of) AS first_day, max(as_of) AS final_day
    FROM listed GROUP BY ALL
)
SELECT as_of, branch_id, count(*) AS open_loans, count(*) - count(reported) AS missing_loans,
       2 * missing_loans > open_loans AS outage
FROM branch_days
JOIN lives USING (branch_id)
LEFT JOIN collapses USING (branch_id)
LEFT JOIN listed USING (deal_id, branch_id, as_of)
WHERE as_of >= first_day AND (as_of <= final_day OR final_day >= last_full_day)
GROUP BY as_of, branch_id
