SELECT DISTINCT deal_id, branch_id, loan_type_name, customer_type,
       ${reporting_product} AS product_group
FROM (${daily_loan_state})
