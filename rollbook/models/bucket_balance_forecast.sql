WITH RECURSIVE moves AS (${month_end_migration}),
latest AS (FROM moves WHERE month_end = (SELECT max(month_end) FROM moves)),
grid AS (
    SELECT DISTINCT branch_id,
           unnest(['current', '1-30', '31-60', '61-90', '91-120', '121-150', '151-180', '180+',
                   'absent']) AS bucket
    FROM latest
), counts AS (
    SELECT origin.branch_id, origin.bucket, target.bucket AS next_bucket,
           coalesce(sum(loans), 0) AS moved
    FROM grid AS origin
    JOIN grid AS target USING (branch_id)
    LEFT JOIN moves ON moves.branch_id = origin.branch_id AND from_bucket = origin.bucket
                   AND to_bucket = target.bucket AND from_bucket != 'absent'
    GROUP BY ALL
), shares AS (
    SELECT *, coalesce(moved / nullif(sum(moved) OVER (PARTITION BY branch_id, bucket), 0),
                       if(bucket = next_bucket, 1, 0)) AS share
    FROM counts
), forecast AS (
    SELECT grid.branch_id, 0 AS months_ahead, bucket,
           CAST(coalesce(sum(closing_balance), 0) AS DOUBLE) AS balance
    FROM grid LEFT JOIN latest ON latest.branch_id = grid.branch_id AND to_bucket = bucket
    GROUP BY ALL
    UNION ALL
    SELECT branch_id, months_ahead + 1, next_bucket, sum(balance * share)
    FROM forecast JOIN shares USING (branch_id, bucket)
    WHERE months_ahead < 12
    GROUP BY ALL
)
FROM forecast WHERE months_ahead > 0
