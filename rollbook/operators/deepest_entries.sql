-- Per row of cure_calendar and loan, the first crossing of each period's highest threshold.
WITH deepest AS (
    SELECT * FROM (${panel_crossings})
    QUALIFY row_number() OVER (PARTITION BY cutoff, deal_id, branch_id, period
                               ORDER BY threshold DESC, as_of) = 1
)
SELECT cutoff, deal_id, branch_id,
       p1.threshold AS p1_threshold, p1.bucket AS p1_bucket,
       p1.as_of AS p1_entry_date, p1.dpd AS p1_entry_dpd,
       p2.threshold AS p2_threshold, p2.bucket AS p2_bucket,
       p2.as_of AS p2_entry_date, p2.dpd AS p2_entry_dpd,
       CASE WHEN p1.threshold IS NULL THEN 'new_entry'
            WHEN p2.threshold IS NULL THEN 'cured'
            ELSE if(p2.threshold - p1.threshold = 30, 'rolled', 'other') END AS transition
FROM (FROM deepest WHERE period = 'p1') AS p1
FULL JOIN (FROM deepest WHERE period = 'p2') AS p2 USING (cutoff, deal_id, branch_id)
