WITH corrected AS (${apply_overdue_corrections})
SELECT deal_id, branch_id,
       CASE WHEN stated.status IS NULL THEN 'added'
            WHEN restated.status IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       stated.p1_threshold AS old_p1_threshold, restated.p1_threshold AS new_p1_threshold,
       stated.p2_threshold AS old_p2_threshold, restated.p2_threshold AS new_p2_threshold,
       stated.status AS old_status, restated.status AS new_status
FROM (${cure_report}) AS stated
FULL JOIN (WITH overdue_fact AS (FROM corrected) FROM (${cure_report})) AS restated
    USING (deal_id, branch_id)
WHERE stated.p1_threshold IS DISTINCT FROM restated.p1_threshold
   OR stated.p2_threshold IS DISTINCT FROM restated.p2_threshold
   OR stated.p1_entry_date IS DISTINCT FROM restated.p1_entry_date
   OR stated.p2_entry_date IS DISTINCT FROM restated.p2_entry_date
