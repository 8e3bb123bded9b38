-- The snapshot rows of each opening date with their routed DPD, once per matching fact row.
SELECT *, coalesce(if(branch_id = 1158, fact_dpd, dpd), 0) AS routed_dpd
FROM (${rows_at_opening_rate})
LEFT JOIN (SELECT deal_id, branch_id, as_of, dpd AS fact_dpd
           FROM overdue_fact WHERE branch_id = 1158) USING (deal_id, branch_id, as_of)
WHERE as_of = opening_date
