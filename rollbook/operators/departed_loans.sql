-- The loans whose branch went on reporting without them, and that are not still reported overdue.
WITH expected_days AS (
    SELECT DISTINCT branch_id, as_of FROM loan_snapshot
    WHERE branch_id != 1158 OR as_of = last_day(as_of)
), last_rows AS (
    SELECT deal_id, branch_id, max(as_of) AS last_listed,
           last(booked_balance ORDER BY as_of) AS last_balance
    FROM (${snapshot_principal})
    GROUP BY ALL
), last_readings AS (
    SELECT deal_id, branch_id, max(as_of) AS last_seen, last(dpd ORDER BY as_of) AS last_dpd
    FROM (${source_readings})
    WHERE dpd IS NOT NULL
    GROUP BY ALL
)
SELECT deal_id, branch_id, last_seen, last_dpd, last_balance
FROM last_rows
JOIN last_readings USING (deal_id, branch_id)
JOIN expected_days USING (branch_id)
WHERE as_of > if(last_dpd >= 1, last_seen, last_listed) + if(branch_id = 1158, 7, 0)
GROUP BY ALL
HAVING branch_id = 1158 OR max(as_of) - min(as_of) >= 7
