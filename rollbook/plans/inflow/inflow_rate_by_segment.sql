WITH inflow_calendar AS (${default_window})
SELECT * EXCLUDE (opening_date), ${rate_in_percent} AS inflow_rate_pct FROM (${segment_sums})
