WITH cure_calendar AS (${default_periods})
SELECT * EXCLUDE (cutoff) FROM (${cure_rows}) ORDER BY deal_id, branch_id
