-- The cure report of each row of cure_calendar.
WITH state AS (${panel_state}),
products AS (SELECT DISTINCT cutoff, deal_id, branch_id, ${reporting_product} AS product_group
             FROM state)
SELECT cutoff, deal_id, branch_id, product_group,
       p1_threshold, p1_bucket, p1_entry_date, p1_entry_dpd,
       CAST(round(coalesce(p1.balance, 0), 2) AS DECIMAL(26, 2)) AS p1_balance,
       p2_threshold, p2_bucket, p2_entry_date, p2_entry_dpd,
       CAST(round(coalesce(p2.balance, 0), 2) AS DECIMAL(26, 2)) AS p2_balance,
       MAP {'rolled': 'Деградация (числитель)', 'cured': 'Не перешёл (cured)',
            'new_entry': 'Вход только в мае', 'other': 'Прочее'}[transition] AS status
FROM (${deepest_entries})
JOIN products USING (cutoff, deal_id, branch_id)
LEFT JOIN (SELECT cutoff, deal_id, branch_id, as_of AS p1_entry_date, balance FROM state) AS p1
    USING (cutoff, deal_id, branch_id, p1_entry_date)
LEFT JOIN (SELECT cutoff, deal_id, branch_id, as_of AS p2_entry_date, balance FROM state) AS p2
    USING (cutoff, deal_id, branch_id, p2_entry_date)
