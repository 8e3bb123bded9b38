WITH cure_calendar AS (${default_periods})
SELECT deal_id, branch_id, as_of, origin, balance,
       CASE WHEN balance_date < as_of THEN 'earlier'
            WHEN balance_date > as_of THEN 'later' END AS balance_source
FROM (${panel_state})
WHERE balance_date IS DISTINCT FROM as_of
