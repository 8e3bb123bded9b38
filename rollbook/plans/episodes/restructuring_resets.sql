WITH days AS (
    SELECT DISTINCT deal_id, branch_id, as_of, coalesce(dpd, 0) AS dpd,
           (coalesce(abs(revised_principal), 0) + coalesce(abs(revised_rollover), 0)
            + coalesce(abs(rollover), 0)) * 0.01 AS restructured
    FROM loan_snapshot
)
SELECT deal_id, branch_id, as_of, lag(as_of) OVER history AS prev_date,
       lag(dpd) OVER history AS prev_dpd,
       CAST(restructured - lag(restructured) OVER history AS DECIMAL(26, 6)) AS amount_rise
FROM days
WINDOW history AS (PARTITION BY deal_id, branch_id ORDER BY as_of)
QUALIFY prev_dpd >= 1 AND dpd <= 0 AND amount_rise > 0
