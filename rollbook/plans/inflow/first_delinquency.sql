SELECT deal_id, branch_id, min(as_of) AS first_overdue_date
FROM (${routed_days}) SEMI JOIN (${performing_cohort}) USING (deal_id, branch_id)
WHERE dpd >= 1 AND as_of BETWEEN '2026-05-01' AND '2026-05-31'
GROUP BY ALL
