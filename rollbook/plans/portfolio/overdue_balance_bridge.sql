WITH moves AS (
    SELECT *, if(from_bucket IN ('current', 'absent'), from_bucket, 'overdue') AS was,
           if(to_bucket IN ('current', 'absent'), to_bucket, 'overdue') AS became
    FROM (${month_end_migration})
)
SELECT month_end, branch_id,
       sum(if(was = 'overdue', opening_balance, 0)) AS opening_overdue,
       sum(if(was = 'current' AND became = 'overdue', closing_balance, 0)) AS entered,
       sum(if(was = 'absent' AND became = 'overdue', closing_balance, 0)) AS added,
       sum(if(was = 'overdue' AND became = 'current', opening_balance, 0)) AS cured,
       sum(if(was = 'overdue' AND became = 'absent', opening_balance, 0)) AS exited,
       sum(if(was = 'overdue' AND became = 'overdue', closing_balance - opening_balance, 0))
           AS changed,
       sum(if(became = 'overdue', closing_balance, 0)) AS closing_overdue
FROM moves
GROUP BY month_end, branch_id
