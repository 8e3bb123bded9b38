SELECT DISTINCT deal_id, branch_id, as_of,
       (SELECT max(nullif(loan_type_name, '')) FROM loan_request_dim AS request
        WHERE request.deal_id = listed.deal_id) AS loan_type_name,
       (SELECT max(nullif(loan_type.loan_type_name, ''))
        FROM loan_request AS request JOIN loan_type USING (loan_type_code)
        WHERE request.deal_id = listed.deal_id) AS request_type_name,
       nullif(trim(customer_type_id, ' '), '') AS customer_type,
       commercial_type_label
FROM (${scoped_rows}) AS listed
LEFT JOIN counterparty USING (customer_id, branch_id)
