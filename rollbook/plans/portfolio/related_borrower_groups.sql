WITH RECURSIVE held AS (
    SELECT DISTINCT customer_id,
           unnest(['loan ' || deal_id || '/' || branch_id,
                   'account ' || nullif(principal_account, ''),
                   'account ' || nullif(rollover_account, ''),
                   'account ' || nullif(revised_rollover_account, '')]) AS thing
    FROM loan_snapshot
    WHERE customer_id IS NOT NULL
), ties AS (
    SELECT DISTINCT one.customer_id AS reached, other.customer_id AS neighbour
    FROM held AS one JOIN held AS other USING (thing)
), reachable AS (
    SELECT customer_id, customer_id AS reached FROM held
    UNION
    SELECT customer_id, neighbour FROM reachable JOIN ties USING (reached)
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size, max(worst) AS group_max_dpd
FROM reachable
JOIN (SELECT customer_id AS reached, max(coalesce(dpd, 0)) AS worst FROM loan_snapshot GROUP BY ALL)
    USING (reached)
GROUP BY customer_id
