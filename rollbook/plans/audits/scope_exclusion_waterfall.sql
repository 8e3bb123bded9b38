WITH inflow_calendar AS (${default_window}),
loans AS (
    SELECT DISTINCT deal_id, branch_id, balance,
           CASE WHEN deal_type_id IS NULL OR deal_type_id NOT IN (355, 356) THEN 'deal_type'
                WHEN office_id IS NULL OR office_id = 1 THEN 'office'
                WHEN NOT eligible THEN 'collateral_sale'
                WHEN routed_dpd != 0 THEN 'not_current'
                WHEN balance IS NULL THEN 'null_balance'
                WHEN balance <= 0 THEN 'no_balance'
                ELSE 'cohort' END AS reason
    FROM (${opening_rows})
)
SELECT branch_id, reason, count(*) AS loans, sum(coalesce(balance, 0)) AS balance
FROM loans
GROUP BY ALL
