-- The denominator's rows for each row of inflow_calendar, with every repeat.
SELECT opening_date, deal_id, branch_id, deal_type_id, office_id, contract_no, customer_id,
       customer_name, nullif(loan_type.loan_type_name, '') AS loan_type_name,
       commercial_type_label, balance AS opening_balance
FROM (${opening_rows})
LEFT JOIN loan_request USING (deal_id)
LEFT JOIN loan_type USING (loan_type_code)
WHERE eligible AND routed_dpd = 0 AND balance > 0
