WITH cure_calendar AS (
    SELECT DATE '2026-03-31' AS baseline, DATE '2026-05-01' AS p2_start,
           p2_start + CAST(range AS INTEGER) AS cutoff
    FROM range(31)
)
SELECT cutoff AS cutoff_date,
       count(*) FILTER (transition = 'rolled') AS rolled,
       count(*) FILTER (transition = 'cured') AS cured,
       count(*) FILTER (transition = 'new_entry') AS new_entries,
       count(*) FILTER (transition = 'other') AS other_loans
FROM cure_calendar LEFT JOIN (${deepest_entries}) USING (cutoff)
GROUP BY cutoff
