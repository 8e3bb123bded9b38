SELECT coalesce(product_group, 'ALL') AS product_group, coalesce(p1_bucket, 'ALL') AS p1_bucket,
       count(*) AS loans,
       count(*) FILTER (p2_threshold = p1_threshold + 30) AS rolled_loans,
       count(*) FILTER (p2_threshold IS NULL) AS cured_loans,
       sum(p1_balance) AS balance,
       sum(if(p2_threshold = p1_threshold + 30, p1_balance, 0)) AS rolled_balance,
       sum(if(p2_threshold IS NULL, p1_balance, 0)) AS cured_balance,
       rolled_balance / nullif(balance, 0) AS roll_rate,
       cured_balance / nullif(balance, 0) AS cure_rate
FROM (${cure_report}) AS report
WHERE p1_threshold IS NOT NULL
GROUP BY CUBE (report.product_group, report.p1_bucket)
HAVING loans > 0
