-- Both sides of the inflow rate in one list. Only numerator rows have a first_overdue_date, and
-- only denominator rows an opening_balance.
FROM (${cohort_rows})
UNION ALL BY NAME
SELECT * EXCLUDE (opening_balance) FROM (${exposure_rows})
