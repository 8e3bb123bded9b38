WITH loans AS (
    SELECT deal_id, branch_id, ${reporting_product} AS product_group,
           last(dpd ORDER BY as_of) FILTER (dpd IS NOT NULL) AS dpd,
           last(balance ORDER BY as_of) AS balance, max(as_of) AS last_seen
    FROM (${daily_loan_state})
    ANTI JOIN (FROM (${departed_loans}) WHERE last_seen < '2026-05-26') USING (deal_id, branch_id)
    GROUP BY deal_id, branch_id, loan_type_name, customer_type
), staged AS (
    SELECT *, coalesce(buckets.bucket, 'current') AS loan_bucket,
           CASE WHEN dpd >= 91 THEN 3 WHEN dpd >= 31 THEN 2 ELSE 1 END AS stage
    FROM loans LEFT JOIN (${bucket_table}) AS buckets ON threshold = ${threshold_reached}
), known_rows AS (
    FROM loan_snapshot WHERE as_of <= '2026-05-26'
), parts AS (
    SELECT deal_id, branch_id, product_group, dpd, loan_bucket AS bucket, stage,
           if(balance < 0, 0, balance) AS exposure,
           if(stage = 3, 1, curve.default_probability) AS default_probability,
           CAST(coalesce(MAP {'Ипотека': 0.35, 'Автокредит': 0.40}[product_group], 0.45) AS DOUBLE)
               AS loss_given_default,
           last_seen, last_seen < '2026-05-19' AS stale
    FROM staged
    LEFT JOIN (WITH loan_snapshot AS (FROM known_rows) FROM (${default_probability_curve})) AS curve
        ON curve.bucket = loan_bucket AND horizon_months = if(stage = 1, 12, 36)
)
SELECT *, exposure * default_probability * loss_given_default AS expected_loss FROM parts
