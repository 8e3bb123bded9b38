WITH inflow_calendar AS (${default_window})
SELECT DISTINCT deal_id, branch_id, if(branch_id = 1158, 'fact', 'snapshot') AS dpd_source,
       dpd AS snapshot_dpd, routed_dpd
FROM (${opening_rows})
WHERE eligible
