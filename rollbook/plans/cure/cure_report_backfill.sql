WITH cure_calendar AS (
    SELECT DISTINCT last_day(as_of - INTERVAL 2 MONTH) AS baseline,
           CAST(date_trunc('month', as_of) AS DATE) AS p2_start, as_of AS cutoff
    FROM loan_snapshot
    WHERE as_of = last_day(as_of)
      AND last_day(as_of - INTERVAL 2 MONTH) IN (SELECT as_of FROM loan_snapshot)
)
SELECT CAST(date_trunc('month', cutoff) AS DATE) AS report_month, * EXCLUDE (cutoff)
FROM (${cure_rows})
