WITH moves AS (FROM (${month_end_migration}) WHERE from_bucket != 'absent'),
cells AS (
    SELECT DISTINCT month_end, from_bucket,
           unnest(['current', '1-30', '31-60', '61-90', '91-120', '121-150', '151-180', '180+',
                   'absent']) AS to_bucket
    FROM moves
), compared AS (
    SELECT cells.*,
           CAST(sum(loans) FILTER (moves.month_end = cells.month_end) AS BIGINT) AS opening_loans,
           CAST(sum(if(moves.to_bucket = cells.to_bucket, loans, 0))
                    FILTER (moves.month_end = cells.month_end) AS BIGINT) AS moved,
           sum(if(moves.to_bucket = cells.to_bucket, loans, 0))
               FILTER (moves.month_end < cells.month_end)
               / sum(loans) FILTER (moves.month_end < cells.month_end) AS share
    FROM cells JOIN moves USING (from_bucket)
    GROUP BY ALL
)
SELECT * EXCLUDE (share), opening_loans * share AS expected,
       (moved - expected) / nullif(sqrt(expected * (1 - share)), 0) AS z_score
FROM compared
WHERE share IS NOT NULL
