WITH cure_calendar AS (${default_periods})
SELECT deal_id, branch_id, as_of, threshold, prev_dpd, dpd FROM (${panel_crossings})
