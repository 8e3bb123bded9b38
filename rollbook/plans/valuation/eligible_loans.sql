SELECT deal_id, branch_id, as_of, dpd, deal_type_id, office_id, customer_id, commercial_type_label
FROM (${scoped_rows})
WHERE eligible AND as_of BETWEEN '2026-04-01' AND '2026-05-26'
