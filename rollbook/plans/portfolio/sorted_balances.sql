-- The balances, in ascending order, that approx_balance_quantiles draws its estimates from.
SELECT as_of, ${threshold_reached} AS threshold,
       list(booked_balance ORDER BY booked_balance) AS balances
FROM (SELECT DISTINCT deal_id, branch_id, as_of, dpd, booked_balance
      FROM (${scoped_rows})
      WHERE eligible AND booked_balance IS NOT NULL)
GROUP BY ALL
