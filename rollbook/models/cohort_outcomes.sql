-- The loans that inflow_risk_scores scores, and what became of them.
SELECT DISTINCT deal_id, branch_id, first_overdue_date IS NOT NULL AS fell_overdue
FROM (${performing_cohort}) LEFT JOIN (${first_delinquency}) USING (deal_id, branch_id)
