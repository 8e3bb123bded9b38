-- Every threshold crossing in the panels of cure_calendar.
SELECT *, if(as_of < p2_start, 'p1', 'p2') AS period
FROM (SELECT *,
             coalesce(lag(dpd) OVER (PARTITION BY cutoff, deal_id, branch_id ORDER BY as_of), 0)
                 AS prev_dpd
      FROM (${panel_days}))
JOIN (${bucket_table}) ON prev_dpd < threshold AND threshold <= dpd
WHERE origin != 'baseline'
