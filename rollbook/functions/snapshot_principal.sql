-- Every snapshot row with its principal in minor units and as a balance, nominal and booked.
SELECT *,
       CAST(CAST(nominal_minor AS DECIMAL(24, 0)) * 0.01 AS DECIMAL(26, 6)) AS nominal_balance,
       CAST(CAST(booked_minor AS DECIMAL(24, 0)) * 0.01 AS DECIMAL(26, 6)) AS booked_balance
FROM (
    SELECT *,
           nullif(nullif(principal_account, ''), rollover_account) IS NOT NULL AS principal_counts,
           nullif(nullif(rollover_account, ''), revised_rollover_account) IS NOT NULL
               AS rollover_counts,
           CAST(if(principal_counts, coalesce(principal, 0), 0) + if(rollover_counts, rollover, 0)
                + overdue + claim_principal + claim_overdue
                + abs(revised_principal) + abs(revised_rollover) AS HUGEINT) AS nominal_minor,
           CAST(if(principal_counts, coalesce(principal_eq, 0), 0)
                + if(rollover_counts, rollover_eq, 0)
                + overdue_eq + claim_principal_eq + claim_overdue_eq
                + abs(revised_principal_eq) + abs(revised_rollover_eq) AS HUGEINT) AS booked_minor
    FROM loan_snapshot
)
