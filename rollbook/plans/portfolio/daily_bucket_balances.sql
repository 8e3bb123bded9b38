SELECT as_of, branch_id, bucket, count(*) AS loans, sum(balance) AS balance
FROM (${bucketed_days})
GROUP BY ALL
