WITH gaps AS (
    SELECT deal_id, branch_id, as_of + 1 AS gap_start,
           lead(as_of) OVER (PARTITION BY deal_id, branch_id ORDER BY as_of) - 1 AS gap_end
    FROM loan_snapshot
    QUALIFY gap_end >= gap_start
)
SELECT gaps.*, CAST(gap_end - gap_start + 1 AS INTEGER) AS missing_days,
       count(DISTINCT as_of) FILTER (dpd IS NOT NULL) AS covered_days,
       count(DISTINCT as_of) FILTER (dpd >= 1) AS overdue_days
FROM gaps
LEFT JOIN overdue_fact AS fact
    ON fact.deal_id = gaps.deal_id AND fact.branch_id = gaps.branch_id
   AND as_of BETWEEN gap_start AND gap_end
GROUP BY ALL
