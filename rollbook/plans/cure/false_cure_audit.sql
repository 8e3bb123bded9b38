SELECT *, CASE WHEN repaid_date IS NULL THEN 'never_repaid'
               WHEN last_dpd >= 1 THEN 'overdue_again'
               ELSE 'repaid' END AS verdict
FROM (SELECT deal_id, branch_id, p1_threshold, p1_entry_date,
             min(as_of) FILTER (dpd <= 0) AS repaid_date,
             max(as_of) AS last_date, last(dpd ORDER BY as_of) AS last_dpd
      FROM (${worst_entry_by_period}) JOIN (${reconcile_dpd}) USING (deal_id, branch_id)
      WHERE transition = 'cured' AND as_of >= p1_entry_date AND dpd IS NOT NULL
      GROUP BY ALL)
