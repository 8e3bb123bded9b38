WITH inflow_calendar AS (${default_window})
SELECT * EXCLUDE (opening_date) FROM (${cohort_rows})
