-- Each loan-day once, from the DPD source that the inflow figures use for its branch.
SELECT deal_id, branch_id, as_of, coalesce(dpd, 0) AS dpd FROM overdue_fact WHERE branch_id = 1158
UNION
SELECT deal_id, branch_id, as_of, coalesce(dpd, 0)
FROM loan_snapshot WHERE branch_id != 1158 AND deal_type_id IN (355, 356)
