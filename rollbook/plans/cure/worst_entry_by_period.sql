WITH cure_calendar AS (${default_periods})
SELECT * EXCLUDE (cutoff, p1_bucket, p2_bucket) FROM (${deepest_entries})
