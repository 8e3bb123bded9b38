WITH inflow_calendar AS (${monthly_windows})
SELECT *, ${rate_in_percent} AS inflow_rate_pct
FROM (SELECT opening_date + 1 AS report_month,
             count(opening_balance) AS cohort_rows, count(first_overdue_date) AS overdue_rows,
             sum(opening_balance) AS denominator, sum(event_balance) AS numerator
      FROM inflow_calendar LEFT JOIN (${inflow_ledger}) USING (opening_date)
      GROUP BY ALL)
