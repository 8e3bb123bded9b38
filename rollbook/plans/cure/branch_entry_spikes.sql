WITH panel AS (${reconcile_dpd}),
counts AS (
    SELECT branch_id, as_of, count(*) AS at_risk, count(*) FILTER (dpd >= 1) AS entries
    FROM panel
    SEMI JOIN (SELECT deal_id, branch_id, as_of + 1 AS as_of FROM panel WHERE dpd <= 0)
        USING (deal_id, branch_id, as_of)
    WHERE dpd IS NOT NULL
    GROUP BY ALL
)
SELECT *, coalesce(entries >= 5 AND entries > expected + 4 * sqrt(expected), false) AS spike
FROM (SELECT own.*, own.at_risk * sum(other.entries) / sum(other.at_risk) AS expected
      FROM counts AS own
      LEFT JOIN counts AS other ON other.as_of = own.as_of AND other.branch_id != own.branch_id
      GROUP BY own.branch_id, own.as_of, own.at_risk, own.entries)
