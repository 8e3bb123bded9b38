WITH exposures AS (
    SELECT as_of, branch_id, customer_id, sum(booked_balance) AS exposure
    FROM (${eligible_days})
    WHERE customer_id IS NOT NULL AND booked_balance > 0
    GROUP BY ALL
), ranked AS (
    SELECT *, exposure / sum(exposure) OVER branch_day AS share,
           row_number() OVER (branch_day ORDER BY exposure DESC, customer_id) AS place
    FROM exposures
    WINDOW branch_day AS (PARTITION BY as_of, branch_id)
)
SELECT as_of, branch_id, count(*) AS customers, sum(exposure) AS balance,
       min(customer_id) FILTER (place = 1) AS top_customer_id,
       sum(share) FILTER (place <= 10) AS top10_share, sum(share * share) AS hhi
FROM ranked
GROUP BY as_of, branch_id
