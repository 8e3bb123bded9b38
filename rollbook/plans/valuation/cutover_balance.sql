SELECT deal_id, branch_id, as_of, 'legacy' AS basis, balance
FROM loan_snapshot LEFT JOIN (${legacy_balance}) USING (deal_id, branch_id, as_of)
WHERE as_of < '2026-04-15'
UNION
SELECT deal_id, branch_id, as_of, basis, balance
FROM (${fx_revalue_daily})
WHERE as_of >= '2026-04-15'
