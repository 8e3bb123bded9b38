SELECT deal_id, branch_id, as_of,
       CAST(0.01 * if(revised_rollover_eq < 0,
                      rollover_eq + overdue_eq + claim_principal_eq + claim_overdue_eq
                          - revised_rollover_eq,
                      rest_eq - hopeless_eq - hopeless_overdue_eq) AS DECIMAL(26, 6)) AS balance
FROM legacy_snapshot
