SELECT DISTINCT deal_id, branch_id, as_of, dpd
FROM overdue_fact SEMI JOIN (${eligible_loans}) USING (deal_id, branch_id)
WHERE as_of BETWEEN '2026-04-01' AND '2026-05-26'
