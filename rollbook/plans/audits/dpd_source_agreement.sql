SELECT branch_id, CAST(date_trunc('month', as_of) AS DATE) AS report_month,
       count(*) FILTER (NOT in_fact) AS snapshot_only,
       count(*) FILTER (snapshot_dpd IS NULL) AS fact_only,
       count(snapshot_dpd) FILTER (in_fact AND fact_dpd IS NULL) AS fact_null,
       count(*) FILTER (fact_dpd = snapshot_dpd) AS equal_days,
       count(*) FILTER (fact_dpd > snapshot_dpd) AS fact_higher,
       count(*) FILTER (fact_dpd < snapshot_dpd) AS snapshot_higher,
       count(*) FILTER ((fact_dpd >= 1 AND snapshot_dpd < 1)
                        OR (fact_dpd < 1 AND snapshot_dpd >= 1))
           AS status_differs
FROM (${source_readings})
GROUP BY ALL
