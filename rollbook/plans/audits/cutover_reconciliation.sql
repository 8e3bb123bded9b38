SELECT DISTINCT deal_id, branch_id, as_of, older.balance AS old_balance,
       newer.balance AS new_balance,
       CAST(new_balance - old_balance AS DECIMAL(26, 6)) AS difference,
       CASE WHEN newer.deal_id IS NULL THEN 'legacy_only'
            WHEN older.deal_id IS NULL THEN 'snapshot_only'
            WHEN difference IS NULL THEN 'null_balance'
            WHEN abs(difference) > 0.01 THEN 'differs' END AS finding
FROM (${legacy_balance}) AS older
FULL JOIN (${fx_revalue_daily}) AS newer USING (deal_id, branch_id, as_of)
WHERE finding IS NOT NULL
  AND as_of IN (SELECT as_of FROM loan_snapshot INTERSECT SELECT as_of FROM legacy_snapshot)
