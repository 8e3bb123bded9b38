WITH observed AS (
    SELECT *, lag(as_of) OVER history AS day_before, lead(as_of) OVER history AS day_after,
           row_number() OVER history
               - row_number() OVER (PARTITION BY deal_id, branch_id, dpd >= 1 ORDER BY as_of)
               AS spell
    FROM (${source_readings})
    WHERE dpd IS NOT NULL
    WINDOW history AS (PARTITION BY deal_id, branch_id ORDER BY as_of)
)
SELECT deal_id, branch_id, min(as_of) AS start_date, max(as_of) AS last_date,
       count(*) AS observed_days, max(dpd) AS max_dpd,
       last(day_after ORDER BY as_of) AS cure_date,
       first(day_before ORDER BY as_of) IS NOT NULL AS start_seen
FROM observed
WHERE dpd >= 1
GROUP BY deal_id, branch_id, spell
