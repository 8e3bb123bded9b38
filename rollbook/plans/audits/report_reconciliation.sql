SELECT deal_id, branch_id, first_overdue_date AS inflow_date, crossing_date,
       CASE WHEN crossing_date IS NULL
                THEN if(inflow_date > '2026-05-26', 'after_cutoff', 'inflow_only')
            WHEN inflow_date IS NULL THEN if(in_cohort, 'cure_only', 'not_in_cohort')
            ELSE if(inflow_date = crossing_date, 'same_date', 'other_date') END AS verdict
FROM (${first_delinquency})
FULL JOIN (SELECT deal_id, branch_id, min(as_of) AS crossing_date
           FROM (${threshold_crossings})
           WHERE threshold = 1 AND as_of >= '2026-05-01'
           GROUP BY ALL) USING (deal_id, branch_id)
LEFT JOIN (SELECT DISTINCT deal_id, branch_id, true AS in_cohort FROM (${performing_cohort}))
    USING (deal_id, branch_id)
