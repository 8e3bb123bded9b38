WITH days AS (${source_readings}),
loans AS (
    SELECT min(as_of) AS start, first(coalesce(dpd, 0) ORDER BY as_of) AS start_dpd,
           min(as_of) FILTER (dpd >= 1) AS first_overdue
    FROM days
    GROUP BY deal_id, branch_id
)
SELECT *, overdue_loans / loans AS overdue_share
FROM (SELECT CAST(date_trunc('week', start) AS DATE) AS start_week, age_days, count(*) AS loans,
             count(*) FILTER (first_overdue <= start + age_days) AS overdue_loans
      FROM (SELECT *, unnest([30, 45, 60]) AS age_days FROM loans)
      WHERE start_dpd <= 0 AND start - (SELECT min(as_of) FROM days) > 7
        AND start + age_days <= (SELECT max(as_of) FROM days)
      GROUP BY ALL)
