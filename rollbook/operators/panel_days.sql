-- The reconciled loan-days of each row of cure_calendar (baseline, p2_start, cutoff).
WITH listed AS (
    SELECT DISTINCT baseline, p2_start, cutoff, deal_id, branch_id, as_of,
           coalesce(dpd, 0) AS snapshot_dpd
    FROM (${scoped_rows}) JOIN cure_calendar ON as_of BETWEEN baseline AND cutoff
    WHERE eligible
), facts AS (
    SELECT DISTINCT deal_id, branch_id, as_of, dpd AS fact_dpd, true AS in_fact FROM overdue_fact
), loan_days AS (
    SELECT * EXCLUDE (snapshot_dpd) FROM listed
    UNION
    SELECT baseline, p2_start, cutoff, deal_id, branch_id, as_of
    FROM (SELECT DISTINCT * EXCLUDE (as_of, snapshot_dpd) FROM listed WHERE as_of > baseline)
    JOIN facts USING (deal_id, branch_id)
    WHERE as_of > baseline AND as_of <= cutoff
)
SELECT p2_start, cutoff, deal_id, branch_id, as_of, coalesce(fact_dpd, snapshot_dpd) AS dpd,
       CASE WHEN as_of = baseline THEN 'baseline'
            WHEN snapshot_dpd IS NOT NULL AND in_fact THEN 'both'
            WHEN in_fact THEN 'fact'
            ELSE 'snapshot' END AS origin
FROM loan_days
LEFT JOIN listed USING (baseline, p2_start, cutoff, deal_id, branch_id, as_of)
LEFT JOIN facts USING (deal_id, branch_id, as_of)
