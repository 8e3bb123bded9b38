-- The panels of cure_calendar with previous DPD, gap-filled balances and latest attributes.
WITH panel AS (${panel_days}),
own AS (
    SELECT cutoff, deal_id, branch_id, as_of, balance, loan_type_name, customer_type
    FROM panel
    JOIN (${cutover_balance}) USING (deal_id, branch_id, as_of)
    JOIN (${enrich_loans}) USING (deal_id, branch_id, as_of)
    WHERE origin IN ('snapshot', 'both')
), latest AS (
    SELECT cutoff, deal_id, branch_id,
           last(loan_type_name ORDER BY as_of) FILTER (loan_type_name IS NOT NULL)
               AS loan_type_name,
           last(customer_type ORDER BY as_of) FILTER (customer_type IS NOT NULL) AS customer_type
    FROM own
    GROUP BY ALL
), nearest AS (
    SELECT cutoff, deal_id, branch_id, panel.as_of, own.balance, own.as_of AS balance_date
    FROM panel JOIN own USING (cutoff, deal_id, branch_id)
    WHERE own.balance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cutoff, deal_id, branch_id, panel.as_of
                               ORDER BY own.as_of > panel.as_of, abs(own.as_of - panel.as_of)) = 1
)
SELECT *, lag(dpd) OVER (PARTITION BY cutoff, deal_id, branch_id ORDER BY as_of) AS prev_dpd
FROM panel
LEFT JOIN nearest USING (cutoff, deal_id, branch_id, as_of)
LEFT JOIN latest USING (cutoff, deal_id, branch_id)
