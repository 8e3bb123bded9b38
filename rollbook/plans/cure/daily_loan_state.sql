WITH cure_calendar AS (${default_periods})
SELECT deal_id, branch_id, as_of, dpd, prev_dpd, balance, loan_type_name, customer_type
FROM (${panel_state})
