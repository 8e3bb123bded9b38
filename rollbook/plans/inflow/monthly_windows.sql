-- Every month that the snapshot both opens and closes.
SELECT DISTINCT last_day(as_of - INTERVAL 1 MONTH) AS opening_date, as_of AS window_end
FROM loan_snapshot
WHERE as_of = last_day(as_of)
  AND last_day(as_of - INTERVAL 1 MONTH) IN (SELECT as_of FROM loan_snapshot)
