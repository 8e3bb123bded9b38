WITH days AS (
    SELECT DATE '2026-06-01' + CAST(range AS INTEGER) AS known_on FROM range(30)
), inflow_calendar AS (${default_window}),
listed AS (
    FROM (${rows_at_opening_rate})
    JOIN days ON CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= known_on
), facts AS (
    SELECT known_on, deal_id, branch_id, as_of, dpd AS fact_dpd
    FROM overdue_fact JOIN days ON CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) <= known_on
    WHERE branch_id = 1158
), cohort AS (
    SELECT known_on, deal_id, branch_id, balance AS opening_balance
    FROM listed
    LEFT JOIN facts USING (known_on, deal_id, branch_id, as_of)
    LEFT JOIN loan_request USING (deal_id)
    WHERE as_of = opening_date AND eligible AND balance > 0
      AND coalesce(if(branch_id = 1158, fact_dpd, dpd), 0) = 0
), events AS (
    FROM (SELECT DISTINCT known_on, deal_id, branch_id, as_of FROM facts WHERE fact_dpd >= 1
          UNION ALL BY NAME
          SELECT known_on, deal_id, branch_id, as_of, balance
          FROM listed WHERE branch_id != 1158 AND deal_type_id IN (355, 356) AND dpd >= 1)
    WHERE as_of BETWEEN '2026-05-01' AND '2026-05-31'
    QUALIFY as_of = min(as_of) OVER (PARTITION BY known_on, deal_id, branch_id)
)
SELECT *, ${rate_in_percent} AS inflow_rate_pct
FROM days
LEFT JOIN (SELECT known_on, sum(opening_balance) AS denominator FROM cohort GROUP BY ALL)
    USING (known_on)
LEFT JOIN (SELECT known_on, sum(if(branch_id = 1158, opening_balance, balance)) AS numerator
           FROM cohort JOIN events USING (known_on, deal_id, branch_id)
           GROUP BY ALL) USING (known_on)
