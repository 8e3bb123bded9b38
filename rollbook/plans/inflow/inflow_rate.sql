SELECT *, ${rate_in_percent} AS inflow_rate_pct
FROM (SELECT (SELECT sum(opening_balance) FROM (${performing_cohort})) AS denominator,
             (SELECT sum(event_balance) FROM (${exposure_at_delinquency})) AS numerator)
