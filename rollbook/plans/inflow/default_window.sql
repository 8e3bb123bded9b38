SELECT DATE '2026-04-30' AS opening_date, DATE '2026-05-31' AS window_end
