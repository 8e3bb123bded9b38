SELECT DISTINCT deal_id, branch_id, as_of, coalesce(fact.dpd, listed.dpd, 0) AS dpd,
       if(fact.dpd IS NULL, 'snapshot', 'fact') AS dpd_source
FROM (${scoped_rows}) AS listed
LEFT JOIN overdue_fact AS fact USING (deal_id, branch_id, as_of)
WHERE eligible AND as_of = '2026-03-31'
