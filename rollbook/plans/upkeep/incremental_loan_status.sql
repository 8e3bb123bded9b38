SELECT deal_id, branch_id, min(as_of) AS first_seen, max(as_of) AS last_seen,
       last(coalesce(listed.dpd, 0) ORDER BY as_of) AS dpd,
       last(customer_id ORDER BY as_of) AS customer_id,
       last(booked_balance ORDER BY as_of) AS balance,
       max(coalesce(listed.dpd, 0)) AS max_dpd,
       max(as_of) FILTER (listed.dpd >= 1) AS last_overdue_date
FROM (${snapshot_principal}) AS listed
GROUP BY deal_id, branch_id
