SELECT *, overdue_days / loan_days AS overdue_share
FROM (SELECT branch_id, as_of + ahead AS window_end, count(*) AS loan_days,
             count(*) FILTER (dpd >= 1) AS overdue_days, max(dpd) AS max_dpd
      FROM (SELECT DISTINCT *, unnest([0, 1, 2, 3, 4, 5, 6]) AS ahead
            FROM overdue_fact WHERE dpd IS NOT NULL)
      GROUP BY ALL)
