WITH valued AS (
    SELECT DISTINCT deal_id, branch_id, listed.currency_id, frozen.balance AS frozen_value,
           if(rate IS NULL, booked_balance, ${revalued_amount}) AS floating_value
    FROM (SELECT *, if(branch_id = 1158, DATE '2026-04-30', first_overdue_date) AS as_of
          FROM (${first_delinquency}))
    JOIN (${snapshot_principal}) AS listed USING (deal_id, branch_id, as_of)
    JOIN (${fx_revalue_fixed}) AS frozen USING (deal_id, branch_id, as_of)
    LEFT JOIN fx_rate
        ON fx_rate.currency_id = listed.currency_id AND fx_rate.as_of = first_overdue_date
)
SELECT currency_id, count(*) AS loans, sum(frozen_value) AS frozen_balance,
       sum(floating_value) AS floating_balance, floating_balance - frozen_balance AS fx_effect
FROM valued
WHERE currency_id IS NOT NULL AND frozen_value IS NOT NULL AND floating_value IS NOT NULL
GROUP BY currency_id
