WITH RECURSIVE live AS (
    SELECT unnest(['current', '1-30', '31-60', '61-90']) AS bucket
), shares AS MATERIALIZED (
    SELECT bucket AS from_bucket, coalesce(to_bucket, bucket) AS to_bucket,
           coalesce(sum(loans) / sum(sum(loans)) OVER (PARTITION BY bucket), 1) AS share
    FROM live LEFT JOIN (${month_end_migration}) AS moves ON moves.from_bucket = bucket
    GROUP BY bucket, moves.to_bucket
), curve AS (
    SELECT bucket, 0 AS horizon_months, CAST(0 AS DOUBLE) AS default_probability FROM live
    UNION ALL
    SELECT from_bucket, max(horizon_months) + 1,
           sum(share * CASE WHEN to_bucket = curve.bucket THEN default_probability
                            WHEN from_bucket = curve.bucket
                                 AND to_bucket IN ('91-120', '121-150', '151-180', '180+') THEN 1
                            ELSE 0 END)
    FROM shares JOIN curve ON horizon_months < 36
    GROUP BY from_bucket
)
FROM curve WHERE horizon_months > 0
