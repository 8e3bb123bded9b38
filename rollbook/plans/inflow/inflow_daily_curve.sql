WITH days AS (
    SELECT DATE '2026-05-01' + CAST(range AS INTEGER) AS as_of FROM range(31)
), daily AS (
    SELECT as_of, count(DISTINCT (deal_id, branch_id)) FILTER (deal_id IS NOT NULL) AS new_loans,
           coalesce(sum(event_balance), 0) AS new_balance
    FROM days LEFT JOIN (${exposure_at_delinquency}) ON first_overdue_date = as_of
    GROUP BY as_of
)
SELECT as_of, new_loans, new_balance, numerator AS total_balance,
       ${rate_in_percent} AS inflow_rate_pct
FROM (SELECT *, sum(new_balance) OVER (ORDER BY as_of) AS numerator,
             (SELECT denominator FROM (${inflow_rate})) AS denominator
      FROM daily)
