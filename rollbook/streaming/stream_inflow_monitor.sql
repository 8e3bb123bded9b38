SELECT *, ${rate_in_percent} AS inflow_rate_pct
FROM (SELECT branch_id, count(*) AS cohort_loans, count(first_overdue_date) AS overdue_loans,
             sum(opening_balance) AS denominator, sum(event_balance) AS numerator
      FROM (SELECT DISTINCT deal_id, branch_id, opening_balance FROM (${performing_cohort}))
      LEFT JOIN (SELECT DISTINCT * EXCLUDE (opening_balance) FROM (${exposure_at_delinquency}))
          USING (deal_id, branch_id)
      GROUP BY branch_id)
