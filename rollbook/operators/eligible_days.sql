-- Every eligible loan-day once, with the preferred DPD.
SELECT DISTINCT deal_id, branch_id, as_of, customer_id, booked_balance,
       coalesce(fact.dpd, listed.dpd, 0) AS dpd
FROM (${scoped_rows}) AS listed
LEFT JOIN overdue_fact AS fact USING (deal_id, branch_id, as_of)
WHERE eligible
