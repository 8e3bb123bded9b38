SELECT DISTINCT deal_id, branch_id, as_of, coalesce(listed.dpd, 0) AS snapshot_dpd,
       fact.dpd AS fact_dpd, greatest(listed.loaded_at, fact.loaded_at) AS detected_at
FROM loan_snapshot AS listed JOIN overdue_fact AS fact USING (deal_id, branch_id, as_of)
WHERE fact_dpd != snapshot_dpd
