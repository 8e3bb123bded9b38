SELECT deal_id, branch_id, as_of, customer_id, max(dpd) OVER customer_day AS worst_dpd,
       count(*) FILTER (dpd >= 91) OVER customer_day AS defaulted_loans, booked_balance AS balance
FROM (${eligible_days})
WHERE customer_id IS NOT NULL
WINDOW customer_day AS (PARTITION BY customer_id, as_of)
QUALIFY dpd <= 0 AND defaulted_loans > 0
