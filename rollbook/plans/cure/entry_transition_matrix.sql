SELECT *, loans / sum(loans) OVER (PARTITION BY p1_bucket) AS share
FROM (SELECT coalesce(p1_bucket, 'none') AS p1_bucket, coalesce(p2_bucket, 'none') AS p2_bucket,
             count(*) AS loans, sum(p1_balance) AS p1_balance, sum(p2_balance) AS p2_balance
      FROM (${cure_report})
      GROUP BY ALL)
