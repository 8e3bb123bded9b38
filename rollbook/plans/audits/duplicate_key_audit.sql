WITH versions AS (
    SELECT 'loan_snapshot' AS table_name, *, count(*) AS copies FROM loan_snapshot GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'legacy_snapshot' AS table_name, *, count(*) AS copies FROM legacy_snapshot GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'overdue_fact' AS table_name, *, count(*) AS copies FROM overdue_fact GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'loan_request' AS table_name, *, count(*) AS copies FROM loan_request GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'loan_request_dim' AS table_name, *, count(*) AS copies
    FROM loan_request_dim GROUP BY ALL
)
SELECT table_name, concat_ws('|', deal_id, branch_id, as_of) AS key_text,
       CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM versions
GROUP BY ALL
HAVING row_count > 1
