WITH history AS (
    SELECT *, min(as_of) FILTER (dpd <= 0) OVER (PARTITION BY deal_id, branch_id) AS repaid_date
    FROM (${first_delinquency}) JOIN (${routed_days}) USING (deal_id, branch_id)
    WHERE as_of BETWEEN first_overdue_date AND DATE '2026-05-31'
)
SELECT deal_id, branch_id, first_overdue_date, count(*) FILTER (dpd >= 1) AS overdue_days,
       max(dpd) AS max_dpd, repaid_date,
       CASE WHEN repaid_date IS NULL THEN 'unpaid'
            WHEN bool_or(as_of > repaid_date AND dpd >= 1) THEN 'relapsed'
            ELSE 'repaid' END AS outcome
FROM history
GROUP BY deal_id, branch_id, first_overdue_date, repaid_date
