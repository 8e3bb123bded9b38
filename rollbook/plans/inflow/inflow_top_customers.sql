WITH inflow_calendar AS (${default_window}),
customers AS (
    SELECT branch_id, customer_id, count(DISTINCT deal_id) AS loans,
           sum(event_balance) AS event_balance
    FROM (${exposure_rows})
    WHERE event_balance IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *, event_balance / nullif(sum(event_balance) OVER (PARTITION BY branch_id), 0)
                  AS branch_share
    FROM customers
)
SELECT branch_id,
       CAST(row_number() OVER (PARTITION BY branch_id ORDER BY event_balance DESC, customer_id)
            AS INTEGER) AS place,
       customer_id, loans, event_balance, branch_share
FROM shares
WHERE customer_id IS NOT NULL
QUALIFY place <= 10
