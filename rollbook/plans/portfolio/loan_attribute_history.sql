WITH days AS (
    SELECT *,
           row_number() OVER (PARTITION BY deal_id, branch_id ORDER BY as_of)
               - row_number() OVER (PARTITION BY deal_id, branch_id, deal_type_id, office_id,
                                                 commercial_type_id, customer_id, currency_id
                                    ORDER BY as_of) AS stretch
    FROM (SELECT DISTINCT * FROM loan_snapshot)
)
SELECT deal_id, branch_id, min(as_of) AS valid_from,
       lead(min(as_of)) OVER (PARTITION BY deal_id, branch_id ORDER BY min(as_of)) AS valid_to,
       deal_type_id, office_id, commercial_type_id, customer_id, currency_id,
       count(*) AS observed_days
FROM days
GROUP BY deal_id, branch_id, deal_type_id, office_id, commercial_type_id, customer_id, currency_id,
         stretch
