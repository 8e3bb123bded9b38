WITH inflow_calendar AS (
    SELECT DISTINCT as_of AS opening_date, as_of + 30 AS window_end
    FROM loan_snapshot
    WHERE as_of + 30 <= (SELECT max(as_of) FROM loan_snapshot)
), loans AS (
    SELECT DISTINCT opening_date, deal_id, branch_id, opening_balance, first_overdue_date,
           event_balance
    FROM (${inflow_ledger})
)
SELECT *, ${rate_in_percent} AS inflow_rate_pct
FROM (SELECT opening_date,
             count(opening_balance) AS cohort_loans, count(first_overdue_date) AS overdue_loans,
             sum(opening_balance) AS denominator, sum(event_balance) AS numerator
      FROM inflow_calendar LEFT JOIN loans USING (opening_date)
      GROUP BY ALL)
