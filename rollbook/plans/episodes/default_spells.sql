WITH observed AS (
    SELECT deal_id, branch_id, as_of, dpd, lag(dpd) OVER history AS prev_dpd,
           count(*) FILTER (dpd >= 1) OVER history AS overdue_days
    FROM (${source_readings})
    WHERE dpd IS NOT NULL
    WINDOW history AS (PARTITION BY deal_id, branch_id ORDER BY as_of)
),
cleared AS (
    SELECT deal_id, branch_id, as_of AS cure_date
    FROM observed
    WHERE dpd <= 0
    QUALIFY as_of - min(as_of) OVER (PARTITION BY deal_id, branch_id, overdue_days) >= 30
),
in_arrears AS (
    SELECT observed.*, cure_date,
           min(as_of) FILTER (dpd >= 91)
               OVER (PARTITION BY observed.deal_id, observed.branch_id, cure_date) AS default_date
    FROM observed
    ASOF LEFT JOIN cleared
        ON observed.deal_id = cleared.deal_id AND observed.branch_id = cleared.branch_id
       AND observed.as_of < cleared.cure_date
    WHERE dpd >= 1
)
SELECT deal_id, branch_id, default_date, max(dpd) AS max_dpd,
       count(*) FILTER (as_of > default_date AND prev_dpd <= 0) AS failed_probations, cure_date
FROM in_arrears
WHERE as_of >= default_date
GROUP BY ALL
