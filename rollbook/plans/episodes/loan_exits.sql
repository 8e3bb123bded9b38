SELECT *, CASE WHEN last_dpd <= 0 OR last_balance <= 0 THEN 'settled'
               WHEN last_dpd >= 91 THEN 'written_off'
               ELSE 'left_overdue' END AS exit_kind
FROM (${departed_loans})
