WITH cure_calendar AS (${default_periods})
SELECT deal_id, branch_id, as_of, dpd, origin FROM (${panel_days})
