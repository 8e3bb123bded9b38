WITH counted AS (
    SELECT days.as_of, branch_id, coalesce(booked_balance, 0) AS owed,
           coalesce(fact_dpd, carried.dpd, 0) AS dpd
    FROM (${source_readings}) AS days
    ASOF JOIN (SELECT DISTINCT deal_id, branch_id, as_of, dpd, eligible, booked_balance
               FROM (${scoped_rows})) AS carried USING (deal_id, branch_id, as_of)
    WHERE eligible
)
SELECT as_of, branch_id, count(*) AS loans, sum(owed) AS balance,
       sum(if(dpd >= 1, owed, 0)) / nullif(balance, 0) AS par_1,
       sum(if(dpd >= 31, owed, 0)) / nullif(balance, 0) AS par_31,
       sum(if(dpd >= 91, owed, 0)) / nullif(balance, 0) AS par_91
FROM counted
GROUP BY as_of, branch_id
