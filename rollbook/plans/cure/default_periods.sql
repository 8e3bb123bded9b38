SELECT DATE '2026-03-31' AS baseline, DATE '2026-05-01' AS p2_start, DATE '2026-05-26' AS cutoff
