WITH inflow_calendar AS (${default_window})
SELECT deal_id, contract_no, customer_id, customer_name, loan_type_name, commercial_type_label,
       opening_date, first_overdue_date,
       CAST(opening_balance AS DECIMAL(26, 6)) AS opening_balance,
       CAST(event_balance AS DECIMAL(26, 6)) AS event_balance,
       CAST(denominator AS DECIMAL(26, 6)) AS denominator,
       CAST(numerator AS DECIMAL(26, 6)) AS numerator,
       inflow_rate_pct, sort_order
FROM (SELECT *, 1 AS sort_order FROM (${exposure_rows})
      UNION ALL BY NAME
      SELECT *, '★ ИТОГО INFLOW RATE' AS contract_no, 'МАЙ 2026 (355+356)' AS customer_name,
             DATE '2026-04-30' AS opening_date, DATE '2026-05-31' AS first_overdue_date,
             denominator AS opening_balance, numerator AS event_balance, 2 AS sort_order
      FROM (${inflow_rate}))
ORDER BY sort_order, first_overdue_date
