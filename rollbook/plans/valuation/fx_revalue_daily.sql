SELECT deal_id, branch_id, as_of, currency_id,
       if(rate IS NULL, 'booked', 'revalued') AS basis,
       if(rate IS NULL, booked_balance, ${revalued_amount}) AS balance
FROM (${snapshot_principal})
LEFT JOIN (FROM fx_rate WHERE currency_id != 0) USING (as_of, currency_id)
