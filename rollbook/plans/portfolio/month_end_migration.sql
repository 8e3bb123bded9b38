WITH months AS (${monthly_windows}), days AS (${bucketed_days})
SELECT window_end AS month_end, branch_id,
       coalesce(opening.bucket, 'absent') AS from_bucket,
       coalesce(closing.bucket, 'absent') AS to_bucket,
       count(*) AS loans,
       sum(coalesce(opening.balance, 0)) AS opening_balance,
       sum(coalesce(closing.balance, 0)) AS closing_balance
FROM (FROM days JOIN months ON as_of = opening_date) AS opening
FULL JOIN (FROM days JOIN months ON as_of = window_end) AS closing
    USING (window_end, deal_id, branch_id)
GROUP BY ALL
