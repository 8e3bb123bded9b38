-- The loans that roll_risk_scores scores, and what became of them.
SELECT deal_id, branch_id, p1_threshold, transition = 'rolled' AS rolled
FROM (${worst_entry_by_period})
WHERE p1_threshold IS NOT NULL
