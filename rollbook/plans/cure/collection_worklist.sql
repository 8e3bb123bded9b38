WITH loans AS (
    SELECT deal_id, branch_id, last(balance ORDER BY as_of) AS balance,
           last(state.dpd ORDER BY as_of) FILTER (state.dpd IS NOT NULL) AS dpd,
           max(as_of) FILTER (state.dpd IS NOT NULL) AS dpd_date, max(as_of) AS last_seen
    FROM (${daily_loan_state}) AS state
    ANTI JOIN (FROM (${departed_loans}) WHERE last_seen < '2026-05-26') USING (deal_id, branch_id)
    GROUP BY deal_id, branch_id
)
SELECT branch_id,
       CAST(row_number() OVER (PARTITION BY branch_id ORDER BY balance DESC, deal_id) AS INTEGER)
           AS place,
       deal_id, dpd, bucket AS next_bucket, dpd_date + (threshold - dpd) AS roll_date, balance,
       last_seen, last_seen < '2026-05-19' AS stale
FROM (FROM loans WHERE dpd >= 1 AND balance > 0)
JOIN (${bucket_table}) ON threshold = ${threshold_reached} + 30
WHERE roll_date <= '2026-06-05'
QUALIFY place <= 20
