SELECT DISTINCT deal_id, branch_id, listed.as_of, listed.currency_id, quote.as_of AS rate_date,
       if(quote.as_of IS NULL, booked_balance, ${revalued_amount}) AS balance
FROM (${snapshot_principal}) AS listed
ASOF LEFT JOIN (FROM fx_rate WHERE rate > 0 AND base > 0) AS quote
    ON quote.currency_id = listed.currency_id AND quote.as_of <= listed.as_of
WHERE listed.currency_id != 0
