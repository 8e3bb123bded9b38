WITH readings AS (
    SELECT 'loan_snapshot' AS table_name, deal_id, branch_id, as_of, greatest(dpd, 0) AS dpd
    FROM loan_snapshot WHERE loan_snapshot.dpd IS NOT NULL
    UNION
    SELECT 'overdue_fact', deal_id, branch_id, as_of, greatest(dpd, 0)
    FROM overdue_fact WHERE dpd IS NOT NULL
), steps AS (
    SELECT * EXCLUDE (dpd), lag(as_of) OVER history AS prev_date,
           lag(dpd) OVER history AS prev_dpd, dpd
    FROM readings
    WINDOW history AS (PARTITION BY table_name, deal_id, branch_id ORDER BY as_of)
)
SELECT *, CAST(dpd - prev_dpd - (as_of - prev_date) AS INTEGER) AS excess_days
FROM steps
WHERE dpd - prev_dpd > as_of - prev_date
