WITH outcomes AS (
    SELECT entry.deal_id, entry.branch_id, threshold, coalesce(entry.balance, 0) AS owed,
           CASE WHEN bool_or(dpd >= threshold + 30) THEN 'rolled'
                WHEN bool_or(dpd <= 0) THEN 'repaid'
                ELSE 'unresolved' END AS outcome
    FROM (${first_bucket_entries}) AS entry
    LEFT JOIN (${source_readings}) AS later
        ON later.deal_id = entry.deal_id AND later.branch_id = entry.branch_id
       AND later.as_of - entry_date BETWEEN 1 AND 31
    WHERE period = 'p1' AND threshold < 181
    GROUP BY entry.deal_id, entry.branch_id, threshold, entry.balance
)
SELECT threshold, count(*) AS entries,
       count(*) FILTER (outcome = 'rolled') AS rolled,
       count(*) FILTER (outcome = 'repaid') AS repaid,
       count(*) FILTER (outcome = 'unresolved') AS unresolved,
       sum(owed) AS balance, sum(if(outcome = 'rolled', owed, 0)) AS rolled_balance,
       rolled_balance / nullif(balance, 0) AS roll_rate
FROM outcomes
GROUP BY threshold
