SELECT table_name, CAST(date_trunc('month', as_of) AS DATE) AS month, count(*) AS row_count,
       count(DISTINCT (deal_id, branch_id)) AS loans
FROM (SELECT 'loan_snapshot' AS table_name, deal_id, branch_id, as_of FROM loan_snapshot
      UNION ALL
      SELECT 'overdue_fact', deal_id, branch_id, as_of FROM overdue_fact)
GROUP BY ALL
