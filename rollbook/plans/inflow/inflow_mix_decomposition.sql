WITH inflow_calendar AS (
    FROM (${default_window}) UNION ALL SELECT DATE '2026-03-31', DATE '2026-04-30'
), months AS (
    SELECT segment, opening_date = '2026-04-30' AS in_may,
           denominator / sum(denominator) OVER (PARTITION BY opening_date) AS weight,
           coalesce(numerator, 0) / denominator AS rate
    FROM (${segment_sums})
    WHERE dimension = 'loan_type_name'
)
SELECT segment AS loan_type_name,
       sum(if(in_may, 0, weight)) AS april_weight, sum(if(in_may, weight, 0)) AS may_weight,
       sum(if(in_may, 0, rate)) AS april_rate, sum(if(in_may, rate, 0)) AS may_rate,
       (may_weight - april_weight) * april_rate AS mix_effect,
       may_weight * (may_rate - april_rate) AS rate_effect
FROM months
GROUP BY segment
