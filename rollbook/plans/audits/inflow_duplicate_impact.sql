WITH inflow_calendar AS (${default_window}),
ledger AS (
    SELECT *, row_number() OVER (PARTITION BY deal_id, branch_id, first_overdue_date) = 1 AS once
    FROM (${inflow_ledger})
)
SELECT branch_id, count(opening_balance) AS cohort_rows, count(DISTINCT deal_id) AS cohort_loans,
       sum(opening_balance) AS denominator, sum(opening_balance) FILTER (once) AS clean_denominator,
       sum(event_balance) AS numerator, sum(event_balance) FILTER (once) AS clean_numerator
FROM ledger
GROUP BY branch_id
