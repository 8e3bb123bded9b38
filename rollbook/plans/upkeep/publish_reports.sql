SELECT 'cure' AS report, DATE '2026-05-01' AS report_month, count(*) AS row_count,
       CAST(coalesce(sum(p1_balance + p2_balance), 0) AS DECIMAL(38, 6)) AS control_total
FROM (${cure_report})
UNION ALL
SELECT 'inflow', DATE '2026-05-01', count(*),
       coalesce(sum(event_balance) FILTER (sort_order = 1), 0)
FROM (${inflow_report})
