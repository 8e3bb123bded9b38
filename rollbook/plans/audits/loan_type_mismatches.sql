WITH dim AS (
    SELECT deal_id, list_sort(list(DISTINCT loan_type_name)) AS names
    FROM loan_request_dim WHERE loan_type_name != '' GROUP BY deal_id
), request AS (
    SELECT deal_id, list_sort(list(DISTINCT loan_type_name)) AS names
    FROM loan_request JOIN loan_type USING (loan_type_code)
    WHERE loan_type_name != '' GROUP BY deal_id
)
SELECT deal_id, coalesce(len(dim.names), 0) AS dim_names,
       coalesce(len(request.names), 0) AS request_names,
       dim.names[-1] AS dim_name, request.names[-1] AS request_name
FROM (SELECT DISTINCT deal_id FROM loan_snapshot)
LEFT JOIN dim USING (deal_id)
LEFT JOIN request USING (deal_id)
WHERE dim.names IS DISTINCT FROM request.names OR dim_names > 1 OR request_names > 1
