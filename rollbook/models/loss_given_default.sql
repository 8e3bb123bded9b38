WITH postings AS (
    SELECT DISTINCT *, CAST(amount_eq * 0.01 AS DECIMAL(38, 6)) AS amount
    FROM workout_posting
    WHERE COLUMNS(*) IS NOT NULL AND posted_on BETWEEN opened_on AND '2026-05-31'
), case_months AS (
    SELECT deal_id, branch_id, opened_on, sum(amount) AS handed_over,
           CAST(unnest(range(1, 37)) AS INTEGER) AS month_number
    FROM postings
    WHERE posting_kind = 'handover'
    GROUP BY deal_id, branch_id, opened_on
    HAVING sum(amount) > 0
), recoveries AS (
    SELECT deal_id, branch_id, opened_on, (posted_on - opened_on) // 30 + 1 AS month_number,
           sum(amount) AS collected
    FROM postings
    WHERE posting_kind = 'recovery'
    GROUP BY ALL
), curve AS (
    SELECT branch_id, month_number, count(*) FILTER (observed) AS cases,
           coalesce(sum(handed_over) FILTER (observed), 0) AS exposure,
           coalesce(sum(collected) FILTER (observed), 0) AS recovered
    FROM (SELECT *, opened_on + (30 * month_number - 1) <= '2026-05-31' AS observed
          FROM case_months)
    LEFT JOIN recoveries USING (deal_id, branch_id, opened_on, month_number)
    GROUP BY ALL
)
SELECT *, CAST(CAST(least(1, greatest(0, 1 - sum(if(cases > 0, recovered / exposure, 0))
                   OVER (PARTITION BY branch_id ORDER BY month_number)))
               AS DECIMAL(14, 13)) AS DECIMAL(7, 6)) AS loss_rate
FROM curve
