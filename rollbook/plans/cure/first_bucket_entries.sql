WITH crossed AS (
    SELECT *, if(month(as_of) = 4, 'p1', 'p2') AS period FROM (${threshold_crossings})
)
SELECT deal_id, branch_id, period, threshold, bucket, as_of AS entry_date,
       crossed.dpd AS entry_dpd, balance
FROM crossed
JOIN (${bucket_table}) USING (threshold)
JOIN (${daily_loan_state}) USING (deal_id, branch_id, as_of)
QUALIFY as_of = min(as_of) OVER (PARTITION BY deal_id, branch_id, period, threshold)
