WITH inflow_calendar AS (${default_window})
SELECT deal_id, branch_id, first_overdue_date, opening_balance, event_balance
FROM (${exposure_rows})
