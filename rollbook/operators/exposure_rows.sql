-- The numerator's rows for each row of inflow_calendar, with every repeat.
WITH arrears AS (
    SELECT opening_date, deal_id, branch_id, min(as_of) AS first_overdue_date
    FROM (${routed_days}) JOIN inflow_calendar ON as_of > opening_date AND as_of <= window_end
    WHERE dpd >= 1
    GROUP BY ALL
), daily_balances AS (
    SELECT opening_date, deal_id, branch_id, as_of AS first_overdue_date, balance
    FROM (${rows_at_opening_rate})
    WHERE branch_id != 1158
)
SELECT * EXCLUDE (balance), if(branch_id = 1158, opening_balance, balance) AS event_balance
FROM (${cohort_rows})
JOIN arrears USING (opening_date, deal_id, branch_id)
LEFT JOIN daily_balances USING (opening_date, deal_id, branch_id, first_overdue_date)
