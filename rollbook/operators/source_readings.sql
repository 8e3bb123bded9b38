-- Every loan-day of either DPD source once, with both readings and the preferred one.
SELECT deal_id, branch_id, as_of, snapshot_dpd, coalesce(in_fact, false) AS in_fact, fact_dpd,
       coalesce(fact_dpd, snapshot_dpd) AS dpd
FROM (SELECT DISTINCT deal_id, branch_id, as_of, coalesce(dpd, 0) AS snapshot_dpd
      FROM loan_snapshot)
FULL JOIN (SELECT DISTINCT deal_id, branch_id, as_of, dpd AS fact_dpd, true AS in_fact
           FROM overdue_fact) USING (deal_id, branch_id, as_of)
