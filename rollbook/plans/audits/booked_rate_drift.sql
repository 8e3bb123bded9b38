SELECT as_of, currency_id, count(*) AS loans, sum(balance) AS revalued_balance,
       sum(booked) AS booked_balance,
       (booked_balance - revalued_balance) / nullif(revalued_balance, 0) AS drift
FROM (SELECT DISTINCT deal_id, branch_id, as_of, currency_id, balance, booked_balance AS booked
      FROM (${fx_revalue_daily}) JOIN (${principal_balance}) USING (deal_id, branch_id, as_of)
      WHERE basis = 'revalued' AND balance IS NOT NULL AND booked_balance IS NOT NULL)
GROUP BY as_of, currency_id
