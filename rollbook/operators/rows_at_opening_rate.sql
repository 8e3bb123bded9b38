-- The snapshot rows of each row of inflow_calendar (opening_date, window_end), valued at the
-- opening date's quote.
SELECT opening_date, window_end, listed.*,
       if(rate IS NULL, booked_balance, ${revalued_amount}) AS balance
FROM (${scoped_rows}) AS listed
JOIN inflow_calendar ON listed.as_of BETWEEN opening_date AND window_end
LEFT JOIN fx_rate ON fx_rate.as_of = opening_date AND fx_rate.currency_id = listed.currency_id
